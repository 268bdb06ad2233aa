"""The ten standard warehouse reports and the joins that resolve each row's channel."""
