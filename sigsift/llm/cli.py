"""Run the corpus operators from the command line: ``python -m sigsift.llm COMMAND --help``.

Every command reads one Parquet table and writes a new one, so commands can be chained.
"""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from sigsift.llm import queries
from sigsift.llm.decontamination import (
    WINDOW_WORDS,
    find_contamination,
    find_contamination_in_index,
    index_corpus,
    remove_contamination,
)
from sigsift.llm.exact_dedup import drop_exact_duplicates
from sigsift.llm.filter_audit import audit_filters
from sigsift.llm.language import fit_language_model, identify_languages
from sigsift.llm.licenses import scan_licenses
from sigsift.llm.mixing import mix_sources, size_and_quality
from sigsift.llm.model_tables import (
    language_model_from_table,
    language_model_to_table,
    quality_model_from_table,
    quality_model_to_table,
)
from sigsift.llm.neighbours import build_index, search_index
from sigsift.llm.packing import assemble_sequences, pack_documents
from sigsift.llm.personal_data import find_personal_data
from sigsift.llm.quality import fit_quality_model, score_quality
from sigsift.llm.simhash import drop_near_duplicates
from sigsift.llm.token_counts import count_tokens
from sigsift.llm.vector_codes import compress_vectors, decode_vectors, encode_vectors
from sigsift.runtime import build_session
from sigsift.sources import files


def _count_tokens(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add n_bytes and n_tokens columns."""
    return count_tokens(docs, args.tokenizer)


def _dedup(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id."""
    return drop_exact_duplicates(docs)


def _near_dedup(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, args.shingle, args.distance)


def _fit_quality(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Fit the compression classifier on labeled documents."""
    spark = docs.sparkSession
    return quality_model_to_table(
        spark, fit_quality_model(docs, spark.read.parquet(args.labels))
    )


def _score_quality(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add a quality_score column using a fitted classifier."""
    scored_df = score_quality(
        docs, quality_model_from_table(docs.sparkSession.read.parquet(args.model))
    )
    return (
        scored_df.filter(col("quality_score") >= args.keep_from)
        if args.keep_from
        else scored_df
    )


def _fit_language(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Fit the language classifier on documents with a lang label."""
    return language_model_to_table(docs.sparkSession, fit_language_model(docs))


def _identify_language(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add lang_pred and lang_score columns using a fitted classifier."""
    return identify_languages(
        docs, language_model_from_table(docs.sparkSession.read.parquet(args.model))
    )


def _scan_licenses(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Annotate each document with the licenses detected in its text."""
    return scan_licenses(docs)


def _mask(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Mask PII in each text with a placeholder for its type, and add an n_personal_spans column."""
    masked_cols = {
        "text": when(col("text").isNotNull(), col("masked_text")),
        "n_personal_spans": F.size("personal_data"),
    }
    return (
        find_personal_data(docs, mask=True)
        .withColumns(masked_cols)
        .drop("masked_text", "personal_data")
    )


def _decontaminate(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove or annotate text spans that match benchmark items."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    if args.mark:
        return find_contamination(docs, benchmark, window=args.window)
    return remove_contamination(
        docs, benchmark, marker=args.replace_with, window=args.window
    )


def _index_texts(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Build a word index of the corpus, so that contamination checks do not need the original texts."""
    return index_corpus(docs)


def _look_up(index: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Find spans that match benchmark items in an index built by index-texts."""
    return find_contamination_in_index(
        index, index.sparkSession.read.parquet(args.benchmark), args.window
    )


def _audit_rules(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Count the rows that custom filters remove from each group, for every filter ordering."""
    failures, losses = (
        {name: expr(sql) for name, sql in rules} for rules in (args.fails, args.loss)
    )
    return audit_filters(docs, failures, args.part, losses, separator=">")


def _audit_filters(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Count the rows that five common filters remove from each source, for every filter ordering."""
    return queries.audit_common_filters(
        docs, docs.sparkSession.read.parquet(args.labels)
    )


def _mix(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Upsample and downsample documents to match the target source weights."""
    size = args.size or size_and_quality(docs.sparkSession)["size"]
    limits = {"budget": args.budget, "max_epochs": args.max_epochs}
    return mix_sources(docs, args.weights, size=size, quality=args.quality, **limits)


def _pack(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Tokenize and pack documents into fixed-length sequences that each follow the source mixture."""
    pieces = pack_documents(
        docs,
        args.tokenizer,
        args.window,
        args.weights,
        end_id=args.end_id,
        packet=args.packet,
    )
    return assemble_sequences(pieces, args.window, pad_id=args.end_id)


def _index(vectors: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Build a cosine similarity index from a (vec_id, embedding) table."""
    return build_index(vectors)


def _search(vectors: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Find the k nearest neighbors in the index for each row of a (vec_id, embedding) table."""
    return search_index(vectors.sparkSession.read.parquet(args.index), vectors, args.k)


def _compress(vectors: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Compress a (vec_id, embedding) table with product quantization, using one byte per subvector."""
    compressed = compress_vectors(vectors, args.parts, args.entries, args.rounds)
    compressed.codebook_table().write.parquet(args.codebooks)
    return compressed.codes


def _encode(vectors: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Encode a (vec_id, embedding) table using the codebooks from a previous compress run."""
    return encode_vectors(vectors, vectors.sparkSession.read.parquet(args.codebooks))


def _decode(codes: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add the embedding reconstructed from each code."""
    return decode_vectors(codes, codes.sparkSession.read.parquet(args.codebooks))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sigsift.llm", description="Prepare text corpora for training with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name, handler):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("table", help="Parquet table to read")
        subparser.add_argument("out", help="new folder for the resulting table")
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        return subparser.add_argument

    add_command("count-tokens", _count_tokens)(
        "--tokenizer", required=True, help="SentencePiece BPE model file"
    )
    add_command("dedup", _dedup)
    add_option = add_command("near-dedup", _near_dedup)
    add_option(
        "--shingle", type=int, default=queries.SHINGLE_WORDS, help="words per shingle"
    )
    add_option(
        "--distance",
        type=int,
        default=queries.MAX_HAMMING_DISTANCE,
        help="most bits in which linked fingerprints differ",
    )

    add_command("fit-quality", _fit_quality)(
        "--labels", required=True, help="table of doc_id and quality, 0 or 1"
    )
    add_option = add_command("score-quality", _score_quality)
    add_option("--model", required=True, help="result of fit-quality")
    add_option(
        "--keep-from",
        type=float,
        metavar="SCORE",
        help="drop the documents that score less",
    )
    add_command("fit-language", _fit_language)
    add_command("identify-language", _identify_language)(
        "--model", required=True, help="result of fit-language"
    )
    add_command("scan-licenses", _scan_licenses)
    add_command("mask", _mask)
    add_option = add_command("decontaminate", _decontaminate)
    add_option("--benchmark", required=True, help="table of item_id and text")
    add_option(
        "--window",
        type=int,
        default=WINDOW_WORDS,
        help="consecutive words of an item that count as a passage",
    )
    add_option(
        "--replace-with",
        default="",
        metavar="MARKER",
        help="what takes the place of each passage",
    )
    add_option(
        "--mark",
        action="store_true",
        help="add the spans and their items, and leave the texts as they are",
    )
    add_command("index-texts", _index_texts)
    add_option = add_command("look-up", _look_up)
    add_option("--benchmark", required=True, help="table of item_id and text")
    add_option(
        "--window",
        type=int,
        default=WINDOW_WORDS,
        help="consecutive words of an item that count as a passage",
    )
    add_command("audit-filters", _audit_filters)(
        "--labels", required=True, help="table of doc_id, quality and toxic"
    )
    condition_kwargs = {"action": "append", "nargs": 2, "metavar": ("NAME", "SQL")}
    add_option = add_command("audit-rules", _audit_rules)
    add_option(
        "--fails",
        required=True,
        help="a filter and the condition under which a row fails it",
        **condition_kwargs,
    )
    add_option(
        "--loss",
        default=[],
        help="a column that counts the removed rows that meet a condition",
        **condition_kwargs,
    )
    add_option(
        "--part",
        default="source",
        metavar="COLUMN",
        help="what the counts are grouped by",
    )

    weights_kwargs = {
        "type": json.loads,
        "help": 'weights by source, such as {"web": 3, "books": 1}',
    }
    add_option = add_command("mix", _mix)
    add_option("--weights", required=True, **weights_kwargs)
    add_option(
        "--size",
        metavar="COLUMN",
        help="each document's size; its number of words by default",
    )
    add_option(
        "--quality",
        metavar="COLUMN",
        help="each document's weight in the sample; equal by default",
    )
    add_option(
        "--budget",
        type=float,
        default=1.0,
        help="size of the mix as a multiple of the table's",
    )
    add_option(
        "--max-epochs",
        type=float,
        default=queries.MAX_EPOCHS,
        help="most times that a source is taken",
    )

    add_option = add_command("pack", _pack)
    add_option(
        "--tokenizer", required=True, help="vocabulary file of the tokenizers library"
    )
    add_option(
        "--window",
        type=int,
        default=queries.SEQUENCE_TOKENS,
        help="tokens per sequence",
    )
    add_option(
        "--end-id",
        type=int,
        default=0,
        help="id that ends each document and pads the last sequence",
    )
    add_option(
        "--packet",
        type=int,
        default=1,
        help="a source gives its tokens in multiples of this",
    )
    add_option("--weights", **weights_kwargs)

    add_command("index", _index)
    add_option = add_command("search", _search)
    add_option("--index", required=True, help="result of index")
    add_option("--k", type=int, default=5, help="neighbours per row")
    add_option = add_command("compress", _compress)
    add_option(
        "--codebooks",
        required=True,
        help="new folder for the table that decodes the codes",
    )
    add_option("--parts", type=int, default=8, help="bytes per vector")
    add_option(
        "--entries", type=int, default=16, help="entries per codebook, up to 256"
    )
    add_option("--rounds", type=int, default=6, help="most times that the entries move")
    for name, handler in (("encode", _encode), ("decode", _decode)):
        add_command(name, handler)(
            "--codebooks", required=True, help="the table that compress wrote"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    spark = SparkSession.getActiveSession() or build_session(settings=settings)
    # Fail fast if the output path exists, since most operators scan their input before writing.
    if files.exists(spark, args.out):
        raise FileExistsError(f"{args.out} already exists")
    args.run(spark.read.parquet(args.table), args).write.parquet(args.out)
    print(
        f"Wrote {spark.read.parquet(files.escape_glob(args.out)).count():,} rows to {args.out}"
    )
