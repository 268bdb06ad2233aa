"""Tests for the channelhouse package."""
