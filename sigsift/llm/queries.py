"""Queries that run each corpus operator on a full table in a data directory, with the corpus pipeline's settings.

The ``*_SQL`` constants are DuckDB reference queries, as far as SQL can express the results. The tests compare the two.
"""

import hashlib
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    bool_or,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
    try_sum,
    when,
)

from sigsift.llm.decontamination import (
    count_leaks,
    find_contamination,
    remove_contamination,
)
from sigsift.llm.exact_dedup import find_exact_duplicates
from sigsift.llm.filter_audit import audit_filters, flag_duplicates, text_statistics
from sigsift.llm.language import fit_language_model, identify_languages
from sigsift.llm.license_templates import CORE_PHRASES
from sigsift.llm.licenses import scan_licenses
from sigsift.llm.mixing import assign_cyclic_weights, plan_mixture, size_and_quality
from sigsift.llm.neighbours import build_index, search_index
from sigsift.llm.packing import assemble_sequences, pack_documents, unpack_token_ids
from sigsift.llm.personal_data import find_personal_data
from sigsift.llm.quality import QualityModel, fit_quality_model, score_quality
from sigsift.llm.simhash import find_near_duplicates
from sigsift.llm.texts import resolve_tokenizer_path
from sigsift.llm.token_counts import count_tokens
from sigsift.llm.vector_codes import compress_vectors
from sigsift.runtime import broadcast_if_small, stored
from sigsift.sources.tables import read_table

COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
# Training sequences take this many tokens from a source at a time, so that each piece has enough context to learn from.
PACKET_TOKENS = 256
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
QUALITY_THRESHOLD = 0.3
COUNTED_PII_KINDS = ("email", "ip", "card", "phone")
REMOVAL_MARKER = "<REMOVED>"


def _is_held_out() -> Column:
    """Flag the 20% of documents held out from classifier training. A null id is not held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document kept from it."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


_LOWERED_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, text_sha256
FROM (SELECT doc_id, sha256({_LOWERED_SQL}) AS text_sha256 FROM documents)
WINDOW same AS (PARTITION BY text_sha256)
"""


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with a CRC-32 of their token ids, keeping the ids as the last column."""
    position_cols = ["doc_tokens", "sequence_id", "offset", "source", "queue_start"]
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        *position_cols,
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in 1,024-token sequences that each match the corpus's source mix."""
    tokenizer = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer, SEQUENCE_TOKENS
    )
    return piece_checksums(pieces).drop("ids")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each training sequence with its token count and its token ids, zero-padded to 1,024."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(docs, tokenizer, SEQUENCE_TOKENS, packet=PACKET_TOKENS)
    return assemble_sequences(pieces, SEQUENCE_TOKENS).withColumn(
        "ids", unpack_token_ids("ids")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, its best match score, and the positions of the three core phrases."""

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    all_matches = col("licenses")
    core_matches = F.filter(
        all_matches,
        lambda match: match["template"].isin(
            [template.name for template in CORE_PHRASES]
        ),
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(core_matches).cast("long").alias("n_base"),
        array_min(core_matches["start"]).alias("first_word"),
        array_max(core_matches["start"]).alias("last_word"),
        format_labels(core_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        coalesce(array_max(all_matches["score"]), lit(0.0)).alias("score"),
    )


CORE_LICENSE_PHRASES_SQL = rf"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), runs AS (
    SELECT doc_id, place - 1 AS place, string_agg(word, ' ') OVER next_four || ' ' AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    WINDOW next_four AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
), phrases(phrase, label) AS (
    VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'), ('cc by nc ', 'cc-by-nc')
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN (FROM runs JOIN phrases ON starts_with(run, phrase)) USING (doc_id)
GROUP BY doc_id
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component of near-duplicates."""
    components = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document for a corpus-sized mixture, with source weights cycling 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    metrics = docs.select("doc_id", "source", size_and_quality(spark).alias("measures"))
    metrics = stored(metrics.select("doc_id", "source", "measures.*"))
    plan = plan_mixture(
        metrics,
        assign_cyclic_weights(metrics, SOURCE_WEIGHTS),
        quality="quality",
        max_epochs=MAX_EPOCHS,
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


SOURCE_SIZES_SQL = r"""
SELECT doc_id, size, CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size
FROM (SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents)
"""


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter("vec_id % 50 = 0"), k=5
    )


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the compression-based quality classifier, excluding the labels of held-out documents."""
    return fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good and whether it meets the quality threshold."""
    docs = read_table(spark, data_dir, "documents")
    score = col("quality_score")
    predicted = (score >= QUALITY_THRESHOLD).cast("int")
    return score_quality(docs, quality_model(spark, docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability. Held-out documents are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(col("doc_id").isNotNull() & ~_is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of its email, IP, card and phone number spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*COUNTED_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("personal_data")).alias("spans"),
    )


def masked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with every PII span replaced by its kind. A null text stays null."""
    return find_personal_data(
        read_table(spark, data_dir, "documents"), mask=True
    ).select(
        "doc_id",
        when(col("text").isNotNull(), col("masked_text")).alias("text"),
        size("personal_data").alias("n_spans"),
    )


def audit_common_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Run ``audit_filters`` by source for five document-level filters, counting the good and toxic documents removed.

    A text fails A if it has under 200 words, B if under half of them are distinct, C if it is over 2% uppercase, D if
    it contains any of ``#$%&*|``, and E if it duplicates a text with a smaller id. Null text is treated as empty. A
    document counts as good or toxic if any of its label rows has a 1 in that column.
    """
    has_symbols = col("text").rlike("[#$%&*|]").alias("has_symbols")
    stats = docs.select(
        "doc_id", "source", has_symbols, text_statistics().alias("statistics")
    )
    flagged = flag_duplicates(
        stored(stats.select("doc_id", "source", "has_symbols", "statistics.*"))
    )
    doc_labels = labels.groupBy("doc_id").agg(
        *(bool_or(col(name) == 1).alias(name) for name in ("quality", "toxic"))
    )
    fail_conditions = {
        "A": expr("n_words < 200"),
        "B": expr("100 * n_distinct_words < 50 * n_words"),
        "C": expr("100 * n_capitals > 2 * n_code_points"),
        "D": col("has_symbols"),
        "E": col("is_copy"),
    }
    loss_conditions = {"good_lost": col("quality"), "toxic_lost": col("toxic")}
    return audit_filters(
        flagged.join(doc_labels, "doc_id", "left"),
        fail_conditions,
        "source",
        loss_conditions,
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of five common filters removes per source, at every step of all 120 filter orderings."""
    return audit_common_filters(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


FILTER_INTERACTIONS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
        if(len(words) < 200, 'A', '') || if(100 * len(list_distinct(words)) < 50 * len(words), 'B', '')
            || if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 2 * length(whole), 'C', '')
            || if(regexp_matches(whole, '[#$%&*|]'), 'D', '')
            || if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '') AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), steps AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
        regexp_matches(failed, '[x' || left(filter_order, step - 1) || ']') AS gone
    FROM (
        SELECT *, unnest([1, 2, 3, 4, 5]) AS step
        FROM (SELECT *, unnest({["".join(order) for order in permutations("ABCDE")]}) AS filter_order FROM judged)
    )
)
SELECT part, filter_order, step,
    count(*) FILTER (NOT fails AND NOT gone) AS kept, count(*) FILTER (fails AND NOT gone) AS removed,
    count(*) FILTER (fails AND gone) AS redundant, count(*) FILTER (failed = letter) AS unique_fails,
    count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
    count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley, letter AS "filter"
FROM steps GROUP BY part, filter_order, step, letter
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a digest of the matching items' ids."""
    contamination = find_contamination(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


_WORDS_SQL = rf"regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

_HITS_SQL = f"""
WITH worded AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), windows AS (
    SELECT item_id, least(len(words), 10) AS size,
        unnest([words[i : i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS run
    FROM (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words FROM benchmark) WHERE len(words) > 0
), runs AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS cut FROM runs)
        JOIN windows ON ahead[:cut] = run
)"""

BENCHMARK_OVERLAP_SQL = f"""{_HITS_SQL}
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each benchmark item, return the number of documents sharing a 10-gram with it and their smallest id."""
    return count_leaks(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


LEAKED_BENCHMARK_ITEMS_SQL = f"""{_HITS_SQL}
SELECT item_id, count(DISTINCT doc_id) AS n_documents, min(doc_id) AS first_doc_id
FROM (SELECT item_id::VARCHAR AS item_id FROM benchmark) LEFT JOIN hits USING (item_id) GROUP BY item_id
"""


def decontaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with every benchmark match replaced by a marker. A null text stays null."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return remove_contamination(
        docs.select("doc_id", "text"), benchmark, marker=REMOVAL_MARKER
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to eight 4-bit codes, with its error, its label's total error, and a codebook digest."""
    compressed = compress_vectors(
        read_table(spark, data_dir, "embeddings"), keep=["label"]
    )
    # Wrap the join key in a struct to make the join null-safe.
    codes = compressed.codes.withColumn("label", struct("label"))
    label_errors = broadcast_if_small(
        codes.groupBy("label").agg(try_sum("error").alias("label_error"))
    )
    digest = hashlib.sha256(
        ",".join(map(str, compressed.codebooks.flat)).encode()
    ).hexdigest()
    return codes.join(label_errors, "label").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )
