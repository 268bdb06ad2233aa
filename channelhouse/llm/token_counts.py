"""Count byte-level BPE tokens without materializing them.

A word's symbols are stored in a linked list, and its adjacent pairs in a min-heap keyed by merge
rank. The lowest-ranked pair is merged until none remain; the token count is the number of initial
symbols minus the number of merges.
"""

import json
import re
from heapq import heapify, heappop, heappush
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from channelhouse.llm.columns import text_or_empty
from channelhouse.llm.workers import apply_text_udf

# Unicode White_Space characters and Latin-1 letters.
WHITESPACE_CHARS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LATIN_CHARS = "A-Za-zÀ-ÖØ-öø-ÿ"
# A pre-token never continues from a letter into a period or comma, or from non-whitespace into
# whitespace. Text can therefore be split there, and each piece counted and cached independently.
PIECE_PATTERN = re.compile(
    f" [{LATIN_CHARS}]+(?=[ .,])|[{WHITESPACE_CHARS}]*[^{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+"
)
PLAIN_WORD_PATTERN = re.compile(f" ?[{LATIN_CHARS}]+")
# The vocabulary encodes visible bytes as themselves and all others as code points from 256 up.
NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
CODE_POINT_TO_BYTE = dict(enumerate(NON_PRINTABLE_BYTES, 256))
NO_MERGES = {}
MAX_CACHED_PIECE_LENGTH = 64
UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, cache_size: int = 2_000_000
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to every row, without a shuffle.

    ``tokenizer_file`` is a byte-level BPE in the JSON format of the ``tokenizers`` library. Counts
    match that library's without added special tokens: a special token string in the text counts as
    one token. Null and empty texts have zero tokens. Rows are counted independently, so ids may be
    null or duplicated. Each Python worker caches the counts of at most ``cache_size`` short words.
    """
    spark = docs.sparkSession
    counter = TokenCounter(json.loads(Path(tokenizer_file).read_bytes()), cache_size)
    broadcast_counter = spark.sparkContext.broadcast(counter)
    n_tokens = apply_text_udf(
        spark, lambda text: broadcast_counter.value.count(text), "bigint"
    )
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty()).cast("bigint"),
            "n_tokens": n_tokens,
        }
    )


class TokenCounter(dict):
    """A lazily populated cache that maps pieces of text to their token counts."""

    def __init__(self, tokenizer_config: dict, cache_size: int):
        _validate_tokenizer(tokenizer_config)
        self.ranks = {}
        for rank, pair in enumerate(tokenizer_config["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault(left.translate(CODE_POINT_TO_BYTE), {})[
                right.translate(CODE_POINT_TO_BYTE)
            ] = rank
        special_tokens = sorted(
            (token["content"] for token in tokenizer_config["added_tokens"]), key=len
        )
        self.specials = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        # Non-plain pieces use the library's pre-tokenizer, whose Unicode tables define a letter.
        self.splitter = ByteLevel(add_prefix_space=False)
        self.cache_size = cache_size

    def count(self, text: bytes) -> int:
        """Return the number of tokens in the full text."""
        parts = self.specials.split(text.decode(errors="replace"))
        n_regular_tokens = sum(
            sum(map(self.__getitem__, PIECE_PATTERN.findall(part))) for part in parts
        )
        return n_regular_tokens + len(parts) - 1

    def __missing__(self, piece: str) -> int:
        if (
            PLAIN_WORD_PATTERN.fullmatch(piece)
            or len(words := self.splitter.pre_tokenize_str(piece)) == 1
        ):
            n_tokens = count_bpe_tokens(piece.encode().decode("latin-1"), self.ranks)
        else:
            n_tokens = sum(self[piece[start:stop]] for _, (start, stop) in words)
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            if len(self) >= self.cache_size:
                self.clear()
            self[piece] = n_tokens
        return n_tokens


def count_bpe_tokens(word: str, ranks: dict[str, dict[str, int]]) -> int:
    """Count a word's symbols after all merges, in O(n log n). The leftmost pair wins ties.

    ``ranks`` is keyed by a pair's left symbol, then its right symbol. Heap entries are encoded as
    ``rank * size + position``.
    """
    size, get_merges = len(word), ranks.get
    # The trailing empty sentinel also precedes position 0 (as index -1) and never merges.
    symbols = [*word, ""]
    prev_index = list(range(-1, size))
    next_index = list(range(1, size + 2))
    heap = [
        rank * size + left
        for left in range(size - 1)
        if (rank := get_merges(symbols[left], NO_MERGES).get(symbols[left + 1]))
        is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = divmod(heappop(heap), size)
        right = next_index[left]
        if get_merges(symbols[left], NO_MERGES).get(symbols[right]) != rank:
            continue  # Stale entry: one of the symbols was merged after this pair was pushed.
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        previous = prev_index[left]
        following = next_index[right]
        next_index[left], prev_index[following] = following, left
        if (rank := get_merges(symbols[previous], NO_MERGES).get(merged)) is not None:
            heappush(heap, rank * size + previous)
        if (rank := get_merges(merged, NO_MERGES).get(symbols[following])) is not None:
            heappush(heap, rank * size + left)
    return size - n_merges


def _validate_tokenizer(tokenizer_config: dict) -> None:
    model = tokenizer_config["model"]
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    added_tokens = tokenizer_config["added_tokens"]
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or tokenizer_config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in UNSUPPORTED_MODEL_OPTIONS)
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only a plain byte-level BPE without a normalizer can be counted"
        )
