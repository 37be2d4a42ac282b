"""Queries over a dataset's ``documents``, ``pages``, ``benchmark`` and ``labels`` tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medalake.llm import mixing, pii, warc
from medalake.llm.decontamination import find_contamination
from medalake.llm.exact_dedup import find_exact_duplicates
from medalake.llm.html_extraction import extract_main_text
from medalake.llm.jaccard import cluster_documents
from medalake.llm.language import identify_languages, train_language_model
from medalake.llm.substrings import remove_repeated_substrings
from medalake.llm.toxicity import score_toxicity, train_toxicity_model
from medalake.sources.dataset import Dataset
from medalake.workspace import materialize, create_temp_folder

TOXICITY_THRESHOLD = 0.7


def held_out() -> Column:
    """Flag the third of documents that is held out from training and used for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def build_standard_mix(docs: DataFrame, only: Sequence[str] = ()) -> DataFrame:
    """Build a mix of 150% of the corpus with round-robin weights 3, 1, 2 and at most two epochs."""
    weight = mixing.round_robin_weights([3, 1, 2])
    return mixing.mix_sources(docs, weight, share=1.5, max_epochs=2, only=only)


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("documents").select("doc_id", "text")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word spans; return word counts and a hash of each remaining text."""
    text_hash = F.sha2("kept_text", 256).alias("kept_sha256")
    return remove_repeated_substrings(_read_document_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", text_hash
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document adds to the training mix, with its source's target."""
    mixed = build_standard_mix(
        Dataset(spark, data_dir).table("documents"), only=["doc_id", "source"]
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, even with some words replaced."""
    return find_contamination(
        _read_document_texts(spark, data_dir),
        Dataset(spark, data_dir).table("benchmark"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, such as emails, IP addresses, card and phone numbers."""
    kinds = [recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("pii", lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return pii.detect_pii(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans("pii").alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC archives and return each page's record metadata."""
    pages = Dataset(spark, data_dir).table("pages")
    folder = create_temp_folder(spark)
    warc.write_archives(pages, folder)
    corrupt_record_error = F.raise_error(F.concat_ws(": ", "path", "offset", "error"))
    records = warc.read_archives(spark, folder).select(
        F.col("headers")["page-id"]
        .cast(pages.schema["page_id"].dataType)
        .alias("page_id"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        "payload_digest",
        F.when(F.isnull("error"), F.col("record_type"))
        .otherwise(corrupt_record_error)
        .alias("record_type"),
        "record_id",
        F.col("headers")["warc-refers-to"].alias("refers_to"),
    )
    return warc.resolve_revisits(materialize(records)).select(
        "page_id",
        F.coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("original.payload_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same text, ignoring whitespace."""
    return find_exact_duplicates(_read_document_texts(spark, data_dir))


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    extracted = extract_main_text(Dataset(spark, data_dir).table("pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (5-gram Jaccard >= 0.8)."""
    return cluster_documents(_read_document_texts(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    model = train_language_model(
        Dataset(spark, data_dir).table("documents").filter(~held_out())
    )
    predictions = identify_languages(_read_document_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out(), "lang_pred", "score", "bits_per_byte"
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training labels."""
    docs = _read_document_texts(spark, data_dir)
    labels = Dataset(spark, data_dir).table("labels")
    return score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(~held_out()))
    ).select(
        "doc_id",
        held_out(),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )
