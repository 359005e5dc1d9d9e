"""Language identification by compression.

A text is compressed once per language, each time with a zstandard dictionary of raw words of
that language. The language whose dictionary gives the smallest result is the answer, and the
relative distance to the second smallest tells how sure it is.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstream.llm.filters import keep_where, worker_cache

_NOT_LETTERS = re.compile(r"[\W\d_]+")
UNDETERMINED = "und"
#: Relative distance of sizes at which the score is 0.5.
HALF_SURE = 0.02


def distinct_words(text: str) -> bytes:
    """Each distinct word of the whole text once, in lower case and in order of appearance, so
    that capitals, marks and repetition do not hide the language."""
    words = dict.fromkeys(_NOT_LETTERS.split(text.lower()))
    if not any(map(str.isalpha, "".join(words))):
        return b""  # numerals such as ½ are no letters
    return " ".join(words).strip().encode("utf-8", "replace")


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Finds matches from three bytes on, which decides short texts."""
    settings = zstandard.ZstdCompressionParameters(
        min_match=3, strategy=zstandard.STRATEGY_GREEDY, window_log=18, hash_log=16, chain_log=16, search_log=3,
        write_content_size=0, write_checksum=0, write_dict_id=0)
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=content)


#: Bytes compressed at a time. With a dictionary of 64 KiB, they fit the window of 256 KiB.
PIECE = 131_072


def compressed_size(packer: zstandard.ZstdCompressor, data: bytes) -> int:
    """Size of ``data`` in pieces, so that the dictionary is in reach of all of a long text."""
    return sum(len(packer.compress(data[k:k + PIECE])) for k in range(0, len(data) or 1, PIECE))


def _languages(model: tuple[tuple[str, bytes], ...]):
    return worker_cache(f"languages {hash(model)}", lambda: [
        (lang, compressor(words), frozenset(words.split())) for lang, words in model])


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text",
                    dictionary_bytes: int = 65_536, sample_docs: int = 400) -> tuple[tuple[str, bytes], ...]:
    """One dictionary per language that ``docs`` names, from about ``sample_docs`` texts of each.

    The sample is picked by the texts' hash and gives up to an eighth of ``dictionary_bytes``
    from each text; both bound the model, not the texts that are classified later. Rows without
    a language or a letter teach nothing; without any other row the model is empty.
    """
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")) \
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("key", F.xxhash64("text"))
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.approx_count_distinct("key").alias("n")).collect()}
    if not sizes:
        return ()
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_docs / n))])
    picked = known.filter(F.pmod("key", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000) \
        .groupBy("lang", "key").agg(F.first(F.left("text", F.lit(dictionary_bytes // 8))).alias("text"))
    model: dict[str, bytearray] = {lang: bytearray() for lang in sizes}
    for row in picked.orderBy("lang", "key").collect():
        model[row["lang"]] += distinct_words(row["text"]) + b"\n"
    return tuple((lang, bytes(words[-dictionary_bytes:])) for lang, words in sorted(model.items()) if words)


def predict(text: str | None, model: tuple[tuple[str, bytes], ...]) -> tuple[str, float]:
    """The language of one text and how sure it is, from 0 (a tie) to 1."""
    words = distinct_words(text or "")
    if not words or not model:
        return UNDETERMINED, 0.0
    split = words.split() if len(words) < 300 else []
    # A few words compress to whole bytes that often tie; then the words a dictionary holds decide.
    sizes = sorted((compressed_size(packer, words) - (sum(w in held for w in split) / len(split) if split else 0), lang)
                   for lang, packer, held in _languages(model))
    if len(sizes) == 1:
        return sizes[0][1], 1.0
    margin = (sizes[1][0] - sizes[0][0]) / sizes[1][0]
    return sizes[0][1], margin / (margin + HALF_SURE)


#: Scores below this reject a text: its two best languages are as good as tied.
MIN_SCORE = 0.05


def keep_identified(docs: DataFrame, model: tuple[tuple[str, bytes], ...], min_score: float = MIN_SCORE,
                    text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has a clear language, with all their columns."""
    def accepts(text: str | None) -> bool:
        lang, score = predict(text, model)
        return lang != UNDETERMINED and score >= min_score

    return keep_where(docs, accepts, text_col)


def identify_languages(docs: DataFrame, model: tuple[tuple[str, bytes], ...], min_score: float = MIN_SCORE,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``' ids with ``lang_pred``, ``score`` (0 to 1) and ``accepted``, one row per row.

    A text is rejected where it has no letter or the two best languages are closer than
    ``min_score``. Null texts count as empty and are ``und`` with score 0, as is every text under
    an empty model. Ids may be null or repeated; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            found = [predict(text.as_py(), model) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64()),
                 pa.array([lang != UNDETERMINED and score >= min_score for lang, score in found], pa.bool_())],
                ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        run, "doc_id long, lang_pred string, score double, accepted boolean")
