"""Pipeline from raw documents to packed training sequences. Part of `tracklytics.llm`.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the dataset directory. All stages but the last return only the ``documents`` columns.
Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.llm.jaccard_join import drop_near_duplicates
from tracklytics.llm.language_id import fit_language_identifier, identify_languages
from tracklytics.llm.packing import build_packing_plan
from tracklytics.llm.pii import pseudonymize_pii, get_surrogate_secret
from tracklytics.llm.tables import read_documents, read_labels
from tracklytics.llm.toxicity import fit_toxicity_model, score_toxicity
from tracklytics.session import build_session, materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and drop documents in unknown languages.

    Texts that are null or contain no letters are dropped. Documents with a null ``lang`` are
    classified as usual and ``lang`` stays null. If no row has a label, all texts containing a
    letter are kept.
    """
    identified_df = identify_languages(docs, fit_language_identifier(docs))
    return identified_df.filter("NOT rejected").select(*DOCUMENT_COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the dataset's ``labels`` table and drop documents predicted to be toxic.

    Null and empty texts are scored as texts with no informative words. If there are no labels,
    all documents are kept.
    """
    model = fit_toxicity_model(docs, read_labels(spark, sf_dir))
    return score_toxicity(docs, model).filter("predicted = 0").select(*DOCUMENT_COLUMNS)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each cluster of exact and near duplicates.

    Repeated rows are deduplicated. Texts with no words and rows with a null ID are not clustered.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def substitute_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and recompute ``n_chars`` for modified texts. No rows are dropped."""
    pseudonymized_df = pseudonymize_pii(
        docs.select(*DOCUMENT_COLUMNS), get_surrogate_secret(spark)
    )
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return pseudonymized_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences. A null or empty text yields one EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_copies),
    ("personal_data", substitute_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output to storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Parse command-line arguments and run the pipeline. Entry point for spark-submit."""
    parser = ArgumentParser(
        description="Filter, deduplicate, pseudonymise and pack a corpus."
    )
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packing plan")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
