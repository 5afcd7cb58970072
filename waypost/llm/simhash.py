"""Near-duplicate document detection with SimHash.

Texts are read once, after which only ids and fingerprints are shuffled. Fingerprints are deduplicated before the
search, BK-trees find pairs of similar fingerprints, and each connected component forms a near-duplicate group.
"""

import re
from dataclasses import dataclass
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from waypost.llm.bk_trees import BITS, TREE_SIZE, hamming_links
from waypost.llm.frames import row_key, get_shuffle_partitions, unique_column_name
from waypost.operators.graphs import connected_components
from waypost.operators.joins import broadcast_if_small, salted_join
from waypost.sources.workspace import materialize, tidied

HASH_SEED = 42
# Process shingle hashes in blocks of this size so that per-block bit counts fit in 16 bits.
VOTE_BLOCK_SIZE = 32_768

# Long texts are split into words one chunk at a time.
_TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,65536}\S*")


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of all shingle hashes as a signed 64-bit integer."""
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _TEXT_CHUNK_PATTERN.finditer(text)
    )
    first_shingle = list(islice(words, shingle_words))
    shifted_iters = (
        islice(it, i, None)
        for i, it in enumerate(tee(chain(first_shingle, words), len(first_shingle)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_iters)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(block := np.fromiter(islice(hashes, VOTE_BLOCK_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(block.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(block)
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()


@dataclass(frozen=True)
class SimHash:
    """Groups documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Each shingle of ``shingle_words`` words
    contributes its XXH64 hash once per occurrence. A bit is set if it is set in more than half of the hashes, so a
    tie leaves it clear. A text with fewer words forms a single shingle, and long texts are not truncated.

    Null and blank texts have fingerprint zero, which is matched like any other. Duplicate rows and rows with a
    null id are included. Extra input columns never cause name collisions. Empty input gives empty results.
    """

    shingle_words: int = 3
    max_distance: int = 2
    tree_size: int = TREE_SIZE

    def fingerprint(self, text_col: str) -> Column:
        """Return the 64-bit fingerprint of a text column as a long."""
        shingle_words = self.shingle_words

        @F.arrow_udf("long")
        def simhash(texts: pa.Array) -> pa.Array:
            return pa.array(
                (compute_simhash(text.as_py() or b"", shingle_words) for text in texts),
                pa.int64(),
            )

        return simhash(F.col(text_col).cast("binary"))

    @tidied
    def components(self, docs_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``, the lowest id in its group.

        ``component_id`` is null only if every id in the group is null.
        """
        members_df = self._with_leaders(
            docs_df.select(F.col("doc_id").alias("member"), "text")
        )
        return members_df.selectExpr(
            "member AS doc_id",
            "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
            "leader AS component_id",
        )

    @tidied
    def deduplicate(self, docs_df: DataFrame) -> DataFrame:
        """Keep one row per group, choosing the lowest id (nulls last) and preserving all columns."""
        key_col = unique_column_name(docs_df, "member")
        member_key = F.struct(
            F.isnull("doc_id").alias("unnamed"), row_key(docs_df).alias("row")
        )
        duplicates_df = materialize(
            self._with_leaders(docs_df.select(member_key.alias("member"), "text"))
            .groupBy(F.col("member").alias(key_col), F.expr("member = leader AS leads"))
            .count()
            .filter("NOT leads OR count > 1")
        )
        keyed_df = docs_df.withColumn(key_col, member_key)
        deduped_df = keyed_df.join(
            broadcast_if_small(duplicates_df.select(key_col)), key_col, "left_anti"
        )
        duplicate_leader_keys_df = duplicates_df.filter("leads").select(key_col)
        if not duplicate_leader_keys_df.isEmpty():
            duplicate_leaders_df = keyed_df.join(
                broadcast_if_small(duplicate_leader_keys_df), key_col, "left_semi"
            )
            deduped_df = deduped_df.union(
                duplicate_leaders_df.dropDuplicates([key_col])
            )
        return deduped_df.drop(key_col)

    def _with_leaders(self, members_df: DataFrame) -> DataFrame:
        """Return each ``member`` with its ``fingerprint`` and ``leader``, the lowest member in its group.

        Rows are salted and materialised, and the group is looked up once per fingerprint and salt. This avoids
        skew by keeping the duplicates of a very common text spread across all tasks.
        """
        salt = F.pmod(
            F.xxhash64(F.monotonically_increasing_id()),
            F.lit(get_shuffle_partitions(members_df)),
        )
        salted_df = materialize(
            members_df.select(
                "member",
                self.fingerprint("text").alias("fingerprint"),
                salt.alias("salt"),
            )
        )
        buckets_df = materialize(
            salted_df.groupBy("fingerprint", "salt").agg(
                F.min("member").alias("leader")
            )
        )
        distinct_df = materialize(
            buckets_df.groupBy("fingerprint").agg(F.min("leader").alias("leader"))
        )

        edges_df = hamming_links(
            distinct_df.select("fingerprint"), self.max_distance, self.tree_size
        )
        components_df = materialize(
            connected_components(edges_df)
            .toDF("fingerprint", "group")
            .join(distinct_df, "fingerprint")
        )
        groups_df = materialize(
            components_df.groupBy("group").agg(
                F.expr("min(leader) AS lowest"), F.expr("count(*) AS count")
            )
        )
        group_min_df = salted_join(components_df, groups_df, "group", groups_df).select(
            "fingerprint", "lowest"
        )
        leaders_df = distinct_df.join(group_min_df, "fingerprint", "left")
        lookup_df = buckets_df.drop("leader").join(leaders_df, "fingerprint")
        return salted_df.join(
            lookup_df.selectExpr(
                "fingerprint", "salt", "coalesce(lowest, leader) AS leader"
            ),
            ["fingerprint", "salt"],
        )
