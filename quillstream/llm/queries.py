"""Ready-made jobs over a folder of tables, each ``job(spark, tables_dir) -> DataFrame``."""

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstream.config import work_dir
from quillstream.llm.exact_dedup import assign_copies
from quillstream.llm.language import identify_languages, learn_languages
from quillstream.llm.licenses import scan_licenses
from quillstream.llm.main_text import extract_main_text
from quillstream.llm.near_dedup import near_duplicates
from quillstream.llm.packing import pack_documents
from quillstream.llm.pieces import encode_pieces
from quillstream.llm.quality import learn_quality, score_quality
from quillstream.llm.token_files import token_file_index, write_token_files
from quillstream.llm.web_archives import read_archives, write_archives
from quillstream.llm.whitening import fit_whitening, whiten


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names on every node."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token files and list each document's place in them."""
    manifest = write_token_files(_table(spark, tables_dir, "documents"), work_dir(spark, "token-files"),
                                 _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_file_index(spark, manifest)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row of each text stays, over a digest index that holds this corpus alone."""
    index = f"digests_{uuid.uuid4().hex}"
    decided = assign_copies(_table(spark, tables_dir, "documents"), index)
    spark.sql(f"DROP TABLE {index}")  # created above; the result no longer reads it
    return decided


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", "quality").filter(_fold(5) != 0)
    return score_quality(docs, learn_quality(docs, labels)).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids."""
    return encode_pieces(_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=0, size=2048)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that name one."""
    docs = _table(spark, tables_dir, "documents")
    model = learn_languages(docs.filter(_fold(3) != 1))
    return identify_languages(docs, model).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names, by phrase and by notice."""
    found = scan_licenses(_table(spark, tables_dir, "documents"))
    phrase_labels = F.transform("phrases", lambda x: x["label"])
    notice_labels = F.transform("notices", lambda x: x["label"])
    at = F.transform("phrases", lambda x: x["at"])
    best = F.coalesce(F.array_max(F.transform("notices", lambda x: x["share"])), F.lit(0.0))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    # A phrase alone names a licence, but less surely than a whole notice.
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(at).alias("first_word"),
        F.array_max(at).alias("last_word"), joined(phrase_labels).alias("base_labels"),
        joined(F.concat(phrase_labels, notice_labels)).alias("labels"),
        F.greatest(best, F.when(F.size("phrases") > 0, 0.5).otherwise(0.0)).alias("score"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 of their five-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), percent=85).drop("text_key")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four leading components of all distinct ones."""
    embeddings = _table(spark, tables_dir, "embeddings")
    model = fit_whitening(embeddings, components=4)
    n, total, error = (model.n, model.total_variance, model.identity_error) if model else (0, 1.0, 0.0)
    shares = F.array(*[F.lit(float(v) / total) for v in (model.variances if model else ())]).cast("array<double>")
    return whiten(embeddings, model).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"), F.lit(error).alias("identity_error"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all web pages to WARC archives and list the records that the archives hold."""
    manifest = write_archives(_table(spark, tables_dir, "pages"), work_dir(spark, "archives"))
    return read_archives(manifest, payloads=False).select(
        "page_id", F.col("payload_end").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
