"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns, regardless
of their names. Every stage processes full texts of any length and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelex.llm import packing, quality, queries, simhash
from farelex.llm.columns import PassthroughColumns
from farelex.operators.checkpoints import checkpoint_as_table
from farelex.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass all quality rules.

    Null and empty texts are dropped; nulls in other columns have no effect. Duplicate rows are
    either all kept or all dropped.
    """
    return quality.filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each SimHash group.

    Null and empty texts form one group. Null ids sort last, ties are broken by content, and exact
    duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents for the source mix, each at most twice, and return them in training order.

    A null source is treated as its own source, and ids may be null. Texts without words are
    dropped, duplicate rows count as separate documents, and ordering ties are broken by a hash.
    """
    passthrough = PassthroughColumns(docs)
    mixed_df = queries.build_standard_mix(
        docs.select(*passthrough.stowed, "doc_id", "text", "source")
    )
    return mixed_df.select(*passthrough.restored)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the sequence pieces with their token ids.

    Documents that are stored together are packed together, so the sequence ids follow the
    curriculum. Duplicate documents are packed once per occurrence, a null or empty text yields
    only the end token id, null ids are preserved, and other columns are ignored.
    """
    progress_df = packing.with_stored_progress(docs)
    sequences = packing.pack_sequences(
        progress_df, queries.get_tokenizer_path(), progress=col("progress")
    )
    return packing.sequence_pieces(sequences)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to shared storage."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_as_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder with documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
