"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. Every stage except the last preserves its input columns.

``python corpus_pipeline.py DATA OUT`` builds a corpus, or resumes an interrupted build.
"""

import argparse
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from sigsift.llm import queries
from sigsift.llm.exact_dedup import drop_exact_duplicates
from sigsift.llm.mixing import (
    copy_index,
    assign_cyclic_weights,
    mix_sources,
    size_and_quality,
)
from sigsift.llm.packing import assemble_sequences, pack_documents
from sigsift.llm.quality import drop_low_quality, quality_score
from sigsift.llm.simhash import drop_near_duplicates
from sigsift.llm.texts import resolve_tokenizer_path
from sigsift.runtime import build_session, stored
from sigsift.sources import files
from sigsift.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier, including those with null or empty text.

    Texts are scored without truncation, and duplicate rows get the same result. Other columns pass through unchanged,
    regardless of name or nulls. Empty input returns an empty DataFrame.
    """
    return drop_low_quality(
        docs, queries.quality_model(spark, docs, sf_dir), queries.QUALITY_THRESHOLD
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id. Identical rows collapse to one.

    Texts are compared without truncation, null text equals the empty string, and null ids sort lowest. Other columns
    pass through unchanged, regardless of name or nulls. Empty input returns an empty DataFrame.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash near-duplicate cluster. Identical rows collapse to one.

    Texts are fingerprinted without truncation, and those that are null or have no words form one cluster. Other columns
    pass through unchanged, regardless of name or nulls. Empty input returns an empty DataFrame.
    """
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including the null source, to its target weight.

    Documents are never split, keep their ids and appear up to three times. Downsampling is weighted by quality score.
    The classifier is fitted on the raw input table, which still contains the low-quality documents. Null or empty text
    counts as zero words, a very long document is included if half of it fits the budget, and duplicate rows count
    separately. Other columns pass through unchanged, regardless of name. Empty input returns an empty DataFrame.
    """
    score = quality_score(
        spark,
        queries.quality_model(spark, read_table(spark, sf_dir, "documents"), sf_dir),
    )
    size = size_and_quality(spark)["size"]
    weights = assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mix_sources(
        docs, weights, size=size, quality=score, max_epochs=queries.MAX_EPOCHS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every document into sequence pieces with their token ids, interleaving sources one packet at a time.

    Adjacent copies produced by mixing are spread across their source's queue. Null or empty text becomes a single
    end-of-document token, a very long text spans multiple sequences, and a null source or id is treated like any other
    value. Other columns are ignored, regardless of name. Empty input produces no pieces.
    """
    tokenizer = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    copy_idx = copy_index("doc_id")
    pieces = pack_documents(
        docs,
        tokenizer,
        queries.SEQUENCE_TOKENS,
        packet=queries.PACKET_TOKENS,
        copy=copy_idx,
    )
    return queries.piece_checksums(pieces)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _count_stage_inputs(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Count input documents by stage and source, without reading the text column."""
    labeled_dfs = (
        docs.select(lit(stage_no).alias("stage_no"), lit(name).alias("stage"), "source")
        for stage_no, (name, docs) in enumerate(inputs.items(), 1)
    )
    return (
        reduce(DataFrame.union, labeled_dfs)
        .groupBy("stage_no", "stage", "source")
        .agg(count("*").alias("n_docs"))
    )


def _register_build_input(spark: SparkSession, sf_dir: str, out: str) -> None:
    """Record the input path in a marker file, so that a build cannot be resumed against a different corpus."""
    marker_path = f"{out}/_INPUT"
    input_path = files.qualified(spark, sf_dir)
    if not files.exists(spark, marker_path):
        files.write_bytes(spark, marker_path, input_path.encode())
    elif (recorded_path := files.read_text(spark, marker_path)) != input_path:
        raise ValueError(f"{out} holds a build of {recorded_path}")


def build(spark: SparkSession, sf_dir: str, out: str) -> DataFrame:
    """Publish each stage's output, the padded ``sequences`` and the ``report`` to ``out``, and return the report.

    The report counts input documents by stage and source. Rerunning with the same ``out`` skips completed outputs, so
    an interrupted application loses at most one stage. Use a new ``out`` if the input tables have changed; resuming
    with a different input directory raises ``ValueError``.
    """

    def load_or_compute(
        name: str, compute_fn: Callable[..., DataFrame], *args
    ) -> DataFrame:
        if not files.find_latest_version(spark, f"{out}/{name}"):
            files.publish_table(compute_fn(*args), f"{out}/{name}")
        return files.read_published(spark, f"{out}/{name}")

    df = read_table(spark, sf_dir, "documents")
    inputs = {}
    _register_build_input(spark, sf_dir, out)
    for name, stage in STAGES:
        inputs[name] = df
        df = load_or_compute(name, stage, spark, df, sf_dir)
    load_or_compute("sequences", assemble_sequences, df, queries.SEQUENCE_TOKENS)
    return load_or_compute("report", _count_stage_inputs, inputs)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument(
        "out", help="folder for the results; a stopped build resumes there"
    )
    args = parser.parse_args(argv)
    report = build(
        SparkSession.getActiveSession() or build_session(), args.data, args.out
    )
    report.groupBy("stage_no", "stage").agg(
        F.sum("n_docs").alias("documents_in")
    ).orderBy("stage_no").show()


if __name__ == "__main__":
    main()
