"""Near-duplicate detection by SimHash (Charikar 2002).

The texts are scanned once to compute fingerprints. Fingerprints are deduplicated before the Hamming distance search,
so a group of exact duplicates adds only one row to that search, regardless of its size.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from sigsift.llm.components import connected_components, skew_safe_lookup_join
from sigsift.llm.pigeonhole import BITS, find_hamming_edges
from sigsift.llm.texts import (
    column,
    text_bytes,
    text_metrics_struct,
    unique_column_name,
)
from sigsift.runtime import stored

SHINGLES_PER_STEP = 1 << 15


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """Return a text's SimHash as a signed 64-bit integer: the bitwise majority of its shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(shingle, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(seed))
    bit_votes = np.zeros(BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_STEP), np.uint64)):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return int(np.packbits(bit_votes > 0).view(np.int64)[0])


def _compute_fingerprints(shingle: int, seed: int, texts: pa.Array) -> tuple[list[int]]:
    return ([fingerprint(text, shingle, seed) for text in texts.to_pylist()],)


def _identity(doc_id: str, text: str) -> Column:
    """Build a composite key that distinguishes documents sharing an id. Keys sort by id, nulls last."""
    return struct(
        column(doc_id).isNull().alias("unnamed"),
        column(doc_id).alias("doc_id"),
        xxhash64(text_bytes(text)).alias("content"),
    )


def _with_component_ids(
    docs: DataFrame, shingle: int, distance: int, seed: int, doc_id: str, text: str
) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and ``leader``, the smallest identity in its component."""
    simhash = text_metrics_struct(
        docs.sparkSession,
        text,
        partial(_compute_fingerprints, shingle, seed),
        "fingerprint long",
    )
    identity = _identity(doc_id, text).alias("identity")
    row_id = monotonically_increasing_id().alias("row")
    hashed_docs = stored(
        docs.select(identity, simhash["fingerprint"].alias("fingerprint")).select(
            "*", row_id
        )
    )
    fingerprints = stored(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("identity").alias("leader"), count("*").alias("copies")
        )
    )

    # Most documents are singletons and their own leader, so the lookup table only covers those with duplicates.
    roots = connected_components(
        find_hamming_edges(fingerprints.select("fingerprint"), distance)
    )
    members = roots.select(
        explode(array("node", "root")).alias("fingerprint"), "root"
    ).distinct()
    linked = stored(members.join(fingerprints, "fingerprint"))
    min_leader = F.min("leader").alias("leader")
    component_leaders = skew_safe_lookup_join(
        linked.drop("leader"),
        linked.groupBy("root").agg(min_leader),
        "root",
        "fingerprint",
    ).drop("root")
    leaders = (
        component_leaders.unionByName(fingerprints.filter("copies > 1"))
        .groupBy("fingerprint")
        .agg(min_leader)
    )
    return skew_safe_lookup_join(hashed_docs, leaders, "fingerprint", "row").withColumn(
        "leader", coalesce("leader", "identity")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    distance: int = 2,
    seed: int = 42,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed 64-bit integer) and ``component_id`` for each input row.

    Shingles are n-grams of ``shingle`` words, split on ASCII whitespace with A-Z lowercased, over the full untruncated
    text; a shorter text is a single shingle. Fingerprints are linked when their Hamming distance is at most
    ``distance``, and ``component_id`` is the smallest id in the document's connected component.

    A null text, or one without words, has fingerprint 0 and is linked like any other. Rows with null ids still connect
    components, but ``component_id`` is null only if all ids in the component are. Duplicate rows and ids each produce
    an output row. Other columns are ignored, and empty input gives empty output.
    """
    components = _with_component_ids(docs, shingle, distance, seed, doc_id, text)
    return components.selectExpr(
        "identity.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    distance: int = 2,
    seed: int = 42,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, per component of ``find_near_duplicates``, with all columns.

    Ties on the id are broken by a hash of the text, and duplicate rows are reduced to one.
    """
    components = _with_component_ids(docs, shingle, distance, seed, doc_id, text)
    identity_col, leader_col, rank_col = (
        unique_column_name(docs, name) for name in ("_identity", "_winner", "_place")
    )
    leaders = components.select(col("leader").alias(leader_col)).distinct()
    # Duplicates are dropped before and after the only shuffle of the texts. The join reuses it if the key types match.
    keyed_docs = docs.withColumn(
        identity_col, _identity(doc_id, text).cast(leaders.schema[leader_col].dataType)
    )
    dedup_window = Window.partitionBy(identity_col).orderBy(column(text).isNull())
    ranked = keyed_docs.withColumn(rank_col, row_number().over(dedup_window))
    deduped = ranked.filter(col(rank_col) == 1).join(
        leaders, col(identity_col) == col(leader_col)
    )
    return deduped.drop(identity_col, leader_col, rank_col)
