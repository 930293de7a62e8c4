"""Quality rules: base text statistics and compression bands.

Repetitive text compresses far better than prose, and encoded or random data
hardly at all.  Short texts compress less than long ones, so the limits depend
on length.  They hold for the whole text and for fixed chunks of it.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boroughlens.llm.batches import map_texts

#: Bytes from which a band holds, and the lowest and highest ratio of raw to compressed size in it.
#: Base64 of random data in lines reaches 1.14 at 384 bytes, 1.21 at 640, 1.26 at 1024, 1.31 at 4096 and 1.33 at
#: most; the lowest ratios lie just above that.  They hold where most bytes are ASCII, as all of encoded data is.  Short
#: prose in scripts with several bytes for each letter compresses less, but still better than noise.
BANDS = (
    (0, 0.0, 3.5), (256, 1.16, 3.5), (384, 1.23, 3.5), (640, 1.27, 3.5), (1024, 1.34, 4.5),
    (4096, 1.4, 6.0), (16384, 1.4, 8.0), (131072, 1.4, 12.0),
)
NOISE = 1.02
CHUNK_BYTES = 8192
#: A text is rejected if more than this share of its chunks is outside the limits.
BAD_CHUNKS = 0.25
ASCII = bytes(range(128))
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW = 5


def repeated_words(words: list, window: int = WINDOW) -> int:
    """Words that lie in a run of `window` words found more than once."""
    if len(words) <= window:
        return 0
    known: dict = {}
    codes = np.fromiter((known.setdefault(w, len(known)) for w in words), np.uint64, len(words))
    codes = (codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    codes ^= codes >> np.uint64(29)
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(32)
    size = len(words) - window + 1
    runs = np.zeros(size, np.uint64)
    for i in range(window):
        runs = runs * np.uint64(0x94D049BB133111EB) + codes[i : i + size]
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    repeated = np.zeros(len(words), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = repeated.copy()
    for i in range(1, window):
        covered[i:] |= repeated[:-i]
    return int(covered.sum())


def _outside(data: bytes, packed: int) -> bool:
    _, low, high = next(b for b in reversed(BANDS) if len(data) >= b[0])
    if low and 2 * len(data.translate(None, ASCII)) > len(data):
        low = NOISE
    return not low <= len(data) / packed <= high


def compression(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of its chunks outside the limits, and whether it passes."""
    if not text:
        return 0.0, 0.0, True
    packed = len(compressor.compress(text))
    bad = 0.0
    if len(text) > CHUNK_BYTES:
        chunks = [text[i : i + CHUNK_BYTES] for i in range(0, len(text) - CHUNK_BYTES // 2, CHUNK_BYTES)]
        bad = sum(_outside(c, len(compressor.compress(c))) for c in chunks) / len(chunks)
    return len(text) / packed, bad, not _outside(text, packed) and bad <= BAD_CHUNKS


def _measure(text: str, compressor: zstandard.ZstdCompressor) -> tuple:
    data = text.encode()
    words = data.split()
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        *compression(data, compressor),
    )


def judge(docs: DataFrame, id: str = "doc_id", text: str = "text", carry: tuple = (), min_words: int = 10, max_repeated: int = 20) -> DataFrame:
    """One row per document: `id`, the columns `carry`, the measures and the verdict.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words in repeated
    5-word windows), ratio, bad_chunks; base_failed (fewer than `min_words`, or
    more than `max_repeated` percent repeated words) and kept (base rules and
    compression limits hold).  A null or empty text has no words and fails.
    """

    def make():
        compressor = zstandard.ZstdCompressor(level=3)
        return lambda texts: (None, list(zip(*(_measure(t, compressor) for t in texts))))

    outputs = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, bad_chunks double, in_band boolean"
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (
        map_texts(docs, text, [F.col(id), *carry], outputs, make)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & F.col("in_band"))
    )


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of `docs` that pass, with their own columns whatever their names."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), F.lit(0).alias("id"))
    return judge(rows, "id", "text", (F.col("row"),)).where("kept").select("row.*")
