"""An exact Jaccard self-join on word shingles that exploits relations between sets (Wang et al., 2017).

1. Documents with identical shingle sets form a *class*. Classes that provably have too many unique
   shingles to form a *link* (a pair that meets the similarity threshold) are pruned.
2. The remaining classes are grouped into *families* of bounded size: a leader, and members stored as
   deltas against it.
3. Shingles are sorted by ascending frequency, and the members' prefixes are indexed. Probing the posting
   lists with block skipping yields the candidate pairs of families.
4. Each candidate pair is verified by intersecting the leaders and deriving the member overlaps from the
   result. Families are compared in bounded blocks to avoid replicating their sets for every pair.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.arguments import require_positive
from trisketch.functions.arrays import to_list_array, sizes_to_offsets, to_struct_array
from trisketch.functions.columns import total
from trisketch.llm.sharing import find_shared_shingles
from trisketch.llm.shingles import Family, min_required_overlap, shingle_sets
from trisketch.llm.skip_index import find_candidate_pairs, passes_positional_filter
from trisketch.llm.tasks import (
    ROW_KEY,
    Batches,
    map_batches,
    apply_text_udf,
    row_key,
    split_batches,
    staged,
    text_or_empty,
)
from trisketch.llm.verification import verify_candidate_pairs
from trisketch.operators.components import connected_components
from trisketch.plans.joins import (
    select_hot_keys,
    detect_hot_keys,
    lookup_join,
    filter_by_keys,
    salted_join,
)
from trisketch.plans.scratch import ScratchTable
from trisketch.plans.workers import shuffle_partitions

_FAMILIES_SCHEMA = "digests array<binary>, sets struct<leader: array<long>, changes: array<array<long>>, doc_ids: array<long>>"
_ENTRIES_SCHEMA = "shingle long, size long, position long, family long"
_LINKS_SCHEMA = "doc_a long, doc_b long, n_common long, n_union long"
_MAX_OPEN_FAMILIES = 4
_CHANGES_PER_FAMILY = 2**15


@dataclass(frozen=True)
class PartitionConfig:
    """Tuning parameters for partitioning the work. They do not affect results."""

    family_size: int = 256
    tile_size: int = 1000
    long_list: int = 32
    block_size: int = 2**19
    bucket_size: int = 2**19


class JaccardJoin:
    """Links documents whose sets of ``n_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is tokenised on ASCII whitespace, with A-Z lowercased. Text shorter than ``n_words`` words yields one
    shingle; null or blank text yields none and is never linked, even to its duplicates. Other duplicate rows
    are linked to each other. Rows with a null ``doc_id`` are linked as usual, but a class or component id is
    null only if all of its rows have a null ``doc_id``. Other columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        n_words: int = 5,
        layout: PartitionConfig = PartitionConfig(),
    ):
        require_positive(n_words=n_words, **vars(layout))
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        if not 0 < self._threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, got {threshold!r}"
            )
        self._docs = docs
        self._n_words = n_words
        self._layout = layout
        profiles = self._profile()
        self._profiles = profiles.frame
        self._classes = self._classify(profiles.stats["n_counted"])
        families = self._gather_families()
        self._families = families.frame
        self._entries = self._index_prefixes(families.stats["n_held"])

    def members(self) -> DataFrame:
        """Return ``doc_id, n_shingles, class_id`` for every row. The class id is its smallest ``doc_id``."""
        class_ids = self._classes.frame.select(
            "digest", F.col("class_id").alias("name")
        )
        return self._named(class_ids).select(
            "doc_id", "n_shingles", F.col("name").alias("class_id")
        )

    def links(self) -> DataFrame:
        """Return ``doc_a, doc_b, n_common, n_union`` for every pair of linked classes.

        A group of near-duplicates yields all of its pairs.
        """
        candidates = find_candidate_pairs(
            self._entries.withColumn("label", F.col("family")), *self._probing
        )
        self_pairs = self._families.select(
            F.col("family").alias("src"), F.col("family").alias("dst")
        )
        list_links = partial(_list_links, threshold=self._threshold)
        links = map_batches(
            self._with_sets(self._linked(candidates).union(self_pairs)),
            list_links,
            _LINKS_SCHEMA,
        )
        sorted_ids = F.sort_array(F.array("doc_a", "doc_b"))
        return links.withColumns({"doc_a": sorted_ids[0], "doc_b": sorted_ids[1]})

    def components(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id`` for every row. The component id is its smallest ``doc_id``."""
        return self._named(self._component_names()).select(
            "doc_id", "n_shingles", F.col("name").alias("component_id")
        )

    def first_of_each_component(self) -> DataFrame:
        """Return the rows with the smallest ``doc_id`` in each connected component.

        All input columns are preserved, and exact duplicates are removed.
        """
        is_first = F.bool_or(F.col("doc_id").eqNullSafe(F.col("name"))).alias(
            "is_first"
        )
        keys = (
            self._named(self._component_names())
            .groupBy(*ROW_KEY)
            .agg(is_first, F.count("*").alias("n_rows"))
        )
        duplicates = staged(
            keys.where("NOT is_first OR n_rows > 1").drop("n_rows"),
            n_repeated=F.count_if("is_first"),
        )
        keyed_docs = self._docs.select(*row_key(), F.struct("*").alias("row"))
        deduplicated = filter_by_keys(keyed_docs, duplicates, ROW_KEY, "left_anti")
        if duplicates.stats["n_repeated"]:
            first_copies = filter_by_keys(
                keyed_docs,
                duplicates.derive(duplicates.frame.where("is_first")),
                ROW_KEY,
            )
            deduplicated = deduplicated.union(first_copies.dropDuplicates(ROW_KEY))
        return deduplicated.select("row.*")

    @property
    def _probing(self) -> tuple[Fraction, int]:
        return self._threshold, self._layout.tile_size

    def _profile(self) -> ScratchTable:
        schema = "n_shingles long, digest binary, lowest long, n_counted long, counted array<long>"
        summarize = partial(
            _summarize_sets, n_words=self._n_words, threshold=self._threshold
        )
        profile = apply_text_udf(self._docs.sparkSession, summarize, schema).alias(
            "profile"
        )
        profiled_docs = self._docs.select(
            *row_key(), F.col("doc_id").cast("long"), profile
        )
        return staged(
            profiled_docs.select(*ROW_KEY, "doc_id", "profile.*"),
            n_counted=total("n_counted"),
        )

    def _classify(self, n_sampled: int) -> ScratchTable:
        """Build one row per class. Each shingle unique to a class lowers the upper bound on its similarity."""
        owner = F.xxhash64("digest").alias("owner")
        sets = self._profiles.select(owner, F.col("counted").alias("shingles"))
        shared = find_shared_shingles(
            sets, n_sampled, self._layout.bucket_size
        ).selectExpr("owner", "size(shared) AS n")
        classes = (
            self._profiles.where("n_shingles > 0")
            .groupBy("digest", "n_shingles", "n_counted", "lowest")
            .agg(
                F.min("doc_id").alias("class_id"),
                F.count("*").alias("n_docs"),
                F.min(F.struct(*ROW_KEY)).alias("at"),
            )
            .select(
                "digest",
                "n_shingles",
                "n_counted",
                "lowest",
                "class_id",
                "n_docs",
                "at.*",
                owner,
            )
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        may_link = F.expr(
            f"(n_shingles - n_counted + coalesce(n, 0)) * {denominator} >= n_shingles * {numerator}"
        )
        flagged = classes.join(shared.hint("merge"), "owner", "left").withColumn(
            "may_link", may_link
        )
        return staged(flagged.drop("owner", "n", "n_counted", "n_shingles"))

    def _gather_families(self) -> ScratchTable:
        """Group candidate classes into families.

        Similar sets usually share the same minimum hash, so sorting by it co-locates them.
        """
        doc_keys = staged(self._classes.frame.where("may_link").select(*ROW_KEY))
        texts = filter_by_keys(
            self._docs.select(*row_key(), text_or_empty()), doc_keys, ROW_KEY
        ).dropDuplicates(ROW_KEY)
        ordered = (
            texts.join(self._classes.frame.where("may_link").hint("merge"), ROW_KEY)
            .repartitionByRange("lowest", "digest")
            .sortWithinPartitions("lowest", F.desc("n_docs"), "class_id")
        )
        build = partial(
            _form_families,
            n_words=self._n_words,
            threshold=self._threshold,
            size=self._layout.family_size,
        )
        families = map_batches(ordered, build, _FAMILIES_SCHEMA).withColumn(
            "family", F.monotonically_increasing_id()
        )
        return staged(
            families,
            n_held=total(F.size("sets.leader") + F.size(F.flatten("sets.changes"))),
        )

    def _index_prefixes(self, n_shingles: int) -> DataFrame:
        shingles = F.concat("sets.leader", F.flatten("sets.changes")).alias("shingles")
        sets = self._families.select(F.col("family").alias("owner"), shingles)
        shared = find_shared_shingles(
            sets, n_shingles, self._layout.bucket_size
        ).withColumnRenamed("owner", "family")
        families = (
            self._families.select("family", "sets")
            .repartition(shuffle_partitions(self._docs.sparkSession), "family")
            .join(shared.hint("merge"), "family")
        )
        return staged(
            map_batches(
                families,
                partial(_index_entries, threshold=self._threshold),
                _ENTRIES_SCHEMA,
            )
        ).frame

    def _component_names(self) -> DataFrame:
        """Return ``digest, name`` (the component id) for the classes that have duplicates or may link."""
        labelled = self._labelled(self._families, self._spanning_links())
        component_ids = staged(
            labelled.groupBy("label").agg(
                F.min(F.array_min("sets.doc_ids")).alias("name")
            )
        )
        family_components = lookup_join(
            labelled.select("label", "digests"), component_ids, ["label"]
        )
        exact_duplicates = self._classes.frame.where(
            "n_docs > 1 AND NOT may_link"
        ).select("digest", "class_id")
        return family_components.select(
            F.explode("digests").alias("digest"), "name"
        ).union(exact_duplicates)

    def _spanning_links(self) -> DataFrame:
        """Return a subset of the links between families that yields the same connected components.

        Entries in a long posting list are first compared only with the entry at the lowest relative position.
        This connects a large group of near-duplicates in linear time, so the full probe can skip its pairs.
        """
        size = F.col("size")
        position = F.col("position")
        head = F.col("head")
        earliest = F.min(
            F.struct((position / size).alias("share"), "family", size, position)
        ).alias("head")
        posting_stats = self._entries.groupBy("shingle").agg(
            F.count("*").alias("n"), earliest
        )
        heads = staged(posting_stats.where(F.col("n") > self._layout.long_list))
        if not heads.n_rows:
            return self._linked(
                find_candidate_pairs(
                    self._entries.withColumn("label", F.col("family")), *self._probing
                )
            )
        head_pairs = (
            lookup_join(
                self._entries,
                heads,
                ["shingle"],
                "inner",
                select_hot_keys(heads.frame, ["shingle"], "n"),
            )
            .where(
                passes_positional_filter(size, position, head["size"], self._threshold)
            )
            .where(
                passes_positional_filter(
                    head["size"], head["position"], size, self._threshold
                )
            )
            .select(F.col("family").alias("src"), head["family"].alias("dst"))
        )
        head_links = self._linked(head_pairs.where("src <> dst").distinct())
        remaining_pairs = find_candidate_pairs(
            self._labelled(self._entries, head_links), *self._probing
        )
        return head_links.union(self._linked(remaining_pairs))

    def _linked(self, pairs: DataFrame) -> DataFrame:
        return verify_candidate_pairs(
            pairs, self._families, self._threshold, self._layout.block_size
        )

    def _with_sets(self, pairs: DataFrame) -> DataFrame:
        joined = pairs = staged(pairs).frame
        for side in ("src", "dst"):
            sets = self._families.select(
                F.col("family").alias(side), F.col("sets").alias(f"{side}_sets")
            )
            joined = salted_join(joined, sets, [side], detect_hot_keys(pairs, [side]))
        return joined

    @staticmethod
    def _labelled(df: DataFrame, links: DataFrame) -> DataFrame:
        joined = lookup_join(
            df, connected_components(links).renamed("family", "label"), ["family"]
        )
        return joined.withColumn("label", F.coalesce("label", "family"))

    def _named(self, ids_by_digest: DataFrame) -> DataFrame:
        """Add the class or component id to every row as ``name``, falling back to the row's own ``doc_id``."""
        profiles = self._profiles.select(*ROW_KEY, "doc_id", "n_shingles", "digest")
        hot_keys = select_hot_keys(self._classes.frame, ["digest"], "n_docs")
        joined = salted_join(
            profiles.where("n_shingles > 0"),
            ids_by_digest,
            ["digest"],
            hot_keys,
            "left",
        )
        all_docs = joined.unionByName(
            profiles.where("n_shingles = 0"), allowMissingColumns=True
        )
        return all_docs.withColumn("name", F.coalesce("name", "doc_id"))


def _summarize_sets(
    texts: pa.Array, n_words: int, threshold: Fraction
) -> pa.StructArray:
    """Compute the size, digest, minimum hash and a hash-based sample (``counted``) of each shingle set.

    The sample covers a fixed hash range, 1.5 times the largest fraction of unique shingles a linked set can
    have. This is enough to prune most sets, and never prunes one that has a link.
    """
    sets = list(shingle_sets(texts, n_words))
    hash_cutoff = int(1.5 * (1 - threshold) * 2**16)
    samples = [shingles[shingles & 0xFFFF < hash_cutoff] for shingles in sets]
    return to_struct_array(
        n_shingles=np.array([len(shingles) for shingles in sets], np.int64),
        digest=pa.array(
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            pa.binary(),
        ),
        lowest=np.array(
            [shingles[0] if len(shingles) else 0 for shingles in sets], np.int64
        ),
        n_counted=np.array([len(shingles) for shingles in samples], np.int64),
        counted=_to_int64_list_array(samples),
    )


@dataclass
class _FamilyBuilder:
    """Accumulates the members of a family. Each member meets the similarity threshold with the leader."""

    leader: np.ndarray
    rows: list[int] = field(default_factory=list)
    changes: list[np.ndarray] = field(default_factory=list)
    n_changes: int = 0

    def admit(self, row: int, shingles: np.ndarray, threshold: Fraction) -> bool:
        changes = np.setxor1d(self.leader, shingles, assume_unique=True)
        n_common = (len(self.leader) + len(shingles) - len(changes)) // 2
        if n_common < min_required_overlap(len(self.leader), len(shingles), threshold):
            return False
        self.rows.append(row)
        self.changes.append(changes)
        self.n_changes += len(changes)
        return True


def _group_into_families(
    sets: Iterable[np.ndarray], threshold: Fraction, size: int
) -> list[_FamilyBuilder]:
    families = []
    for _, group in groupby(enumerate(sets), key=lambda indexed_set: indexed_set[1][0]):
        recent: deque[_FamilyBuilder] = deque(maxlen=_MAX_OPEN_FAMILIES)
        for row, shingles in group:
            match_index = next(
                (
                    i
                    for i, family in enumerate(recent)
                    if family.admit(row, shingles, threshold)
                ),
                None,
            )
            if match_index is None:
                families.append(
                    family := _FamilyBuilder(shingles, [row], [shingles[:0]])
                )
            else:
                family = recent[match_index]
                del recent[match_index]
            if len(family.rows) < size and family.n_changes < _CHANGES_PER_FAMILY:
                recent.appendleft(family)
    return families


def _form_families(
    batches: Batches, n_words: int, threshold: Fraction, size: int
) -> Batches:
    for batch in split_batches(batches):
        families = _group_into_families(
            shingle_sets(batch["text"], n_words), threshold, size
        )
        rows = [row for family in families for row in family.rows]
        offsets = sizes_to_offsets([len(family.rows) for family in families])
        sets = to_struct_array(
            leader=_to_int64_list_array([family.leader for family in families]),
            changes=to_list_array(
                _to_int64_list_array(
                    [changes for family in families for changes in family.changes]
                ),
                offsets,
            ),
            doc_ids=to_list_array(batch["class_id"].take(rows), offsets),
        )
        yield pa.record_batch(
            {
                "digests": to_list_array(batch["digest"].take(rows), offsets),
                "sets": sets,
            }
        )


def _index_entries(batches: Batches, threshold: Fraction) -> Batches:
    for batch in batches:
        entries = []
        for family, sets, shared in zip(
            batch["family"].to_numpy(), batch["sets"], batch["shared"]
        ):
            shingles, sizes, positions = Family.from_arrow(sets).prefix_entries(
                shared.values.to_numpy(), threshold
            )
            entries.append((shingles, sizes, positions, np.full(len(shingles), family)))
        if entries:
            yield pa.record_batch(
                list(map(np.concatenate, zip(*entries))),
                ["shingle", "size", "position", "family"],
            )


def _member_links(
    batch: pa.RecordBatch, threshold: Fraction
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each pair of families, yield the linked member indexes and their intersection and union sizes."""
    for src, dst in zip(
        map(Family.from_arrow, batch["src_sets"]),
        map(Family.from_arrow, batch["dst_sets"]),
    ):
        overlaps = src.overlaps(dst)
        left, right = np.nonzero(
            overlaps >= min_required_overlap(src.sizes[:, None], dst.sizes, threshold)
        )
        yield left, right, overlaps[left, right], src.sizes[left] + dst.sizes[
            right
        ] - overlaps[left, right]


def _list_links(batches: Batches, threshold: Fraction) -> Batches:
    for batch in batches:
        for row, (left, right, n_common, n_union) in enumerate(
            _member_links(batch, threshold)
        ):
            src_ids, dst_ids = (
                batch[name][row]["doc_ids"].values for name in ("src_sets", "dst_sets")
            )
            columns = [src_ids.take(left), dst_ids.take(right), n_common, n_union]
            links = pa.record_batch(columns, ["doc_a", "doc_b", "n_common", "n_union"])
            yield (
                links.filter(left < right)
                if batch["src"][row] == batch["dst"][row]
                else links
            )


def _to_int64_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return pa.array(arrays, pa.list_(pa.int64()))
