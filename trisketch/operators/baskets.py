"""Triangle counting for co-occurrence graphs, where two items are adjacent if they share a basket.

A basket of ``n`` items is a clique of about ``n**2 / 2`` edges, so only small baskets are expanded into
edges. Items that appear in exactly the same large baskets are grouped into equivalence classes, and
the edge and triangle counts for those baskets are computed from the class sizes.
The result is exact either way.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.arguments import require_positive
from trisketch.functions.columns import all_not_null, total, to_decimal
from trisketch.operators.graph import ENDPOINT_COLUMNS, symmetrize_edges, endpoints
from trisketch.operators.triangles import GraphSize, count_triangles, triangle_fans
from trisketch.plans.joins import select_hot_keys, inner_join, lookup_join
from trisketch.plans.scratch import ScratchTable, materialize
from trisketch.plans.windows import with_row_numbers

MAX_SMALL_BASKET_SIZE = 256


def cooccurrence_profile(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    small_basket: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return one row with ``n_vertices, n_edges, triangles``. ``item_col`` must name an integer column."""
    require_positive(small_basket=small_basket)
    members = (
        df.where(all_not_null([basket_col, item_col]))
        .select(basket_col, F.col(item_col).cast("long"))
        .toDF("basket", "item")
    )
    large_baskets = _keys_above_limit(members, "basket", small_basket)
    if not large_baskets.n_rows:
        return _profile(materialize(_pairs(members)))

    hot_keys = select_hot_keys(large_baskets.frame, ["basket"], "count")
    cliques = _CliqueGraph(
        lookup_join(members, large_baskets, ["basket"], "left_semi", hot_keys),
        small_basket,
    )
    residual_edges = cliques.uncovered(
        _pairs(lookup_join(members, large_baskets, ["basket"], "left_anti", hot_keys))
    )
    return _profile(residual_edges, cliques)


class _CliqueGraph:
    """The co-occurrence graph of the large baskets, stored as links between item equivalence classes."""

    def __init__(self, members: DataFrame, max_signature_size: int):
        members = materialize(members.distinct()).frame
        self._classes = _item_classes(members, max_signature_size)
        sizes = self._classes.frame.groupBy("class").agg(F.count("*").alias("size"))
        self._sizes = materialize(
            with_row_numbers(sizes, ["class"], ["size"]).drop("group_size"),
            largest=F.max("size"),
        )
        # Give each class a unique code such that code % base is the class size.
        self._base = (self._sizes.stats["largest"] or 0) + 1
        code = (F.col("position") * self._base + F.col("size")).alias("code")
        # One representative per class is enough, since all its items appear in the same baskets.
        representatives = lookup_join(
            members.withColumnRenamed("item", "class"), self._sizes, ["class"], "inner"
        )
        basket_classes = materialize(representatives.select("basket", "class", code))
        pairs = inner_join(
            basket_classes,
            basket_classes.renamed("basket", "other", "other_code"),
            ["basket"],
        ).where("class <= other")
        self._pairs = materialize(
            pairs.select("class", "code", "other", "other_code").distinct()
        )
        # Links are symmetric, and every class has a self-loop.
        reversed_pairs = self._pairs.frame.where("class < other").select(
            "other", "other_code", "class", "code"
        )
        size_cols = (F.col("code") % self._base).alias("size"), (
            F.col("other_code") % self._base
        ).alias("other_size")
        self._links = self._pairs.derive(
            self._pairs.frame.union(reversed_pairs).select(
                "class", "other", *size_cols
            ),
            growth=2,
        )

    def uncovered(self, edges: DataFrame) -> ScratchTable:
        """Return the residual edges: those not covered by any large basket."""
        for endpoint, class_col in zip(ENDPOINT_COLUMNS, ("class", "other")):
            # An item that is in no large basket uses its own id as its class, which matches no link.
            edges = lookup_join(
                edges, self._classes.renamed(endpoint, class_col), [endpoint]
            ).withColumn(class_col, F.coalesce(class_col, endpoint))
        return materialize(
            lookup_join(edges, self._links, ["class", "other"], "left_anti").select(
                *ENDPOINT_COLUMNS
            )
        )

    def joined_items(self) -> DataFrame:
        """Return the items that share a large basket with another item."""
        linked_classes = (
            self._links.frame.where(F.col("other_size") > _is_same_class())
            .select("class")
            .distinct()
        )
        return lookup_join(
            self._classes.frame,
            self._sizes.derive(linked_classes),
            ["class"],
            "left_semi",
        ).select("item")

    def n_edges(self) -> Column:
        return (
            _scalar_sum(
                self._links.frame,
                to_decimal(F.col("size")) * (F.col("other_size") - _is_same_class()),
            )
            / 2
        )

    def n_triangles(self) -> Column:
        """Count triangles whose three edges are all covered by large baskets."""
        size, links = F.col("size"), self._links.frame
        n_pairs = to_decimal(size) * (size - 1) / 2
        in_one_class = _scalar_sum(self._sizes.frame, n_pairs * (size - 2)) / 3
        in_two_classes = _scalar_sum(
            links.where(_is_same_class() == 0), n_pairs * F.col("other_size")
        )
        fans = triangle_fans(
            self._pairs.frame.select("code", "other_code").toDF(*ENDPOINT_COLUMNS)
        )
        first_size, second_size = (
            F.col(vertex_col) % self._base for vertex_col in ("first", "second")
        )
        thirds_size = F.aggregate(
            "thirds", F.lit(0).cast("long"), lambda acc, code: acc + code % self._base
        )
        in_three_classes = _scalar_sum(
            fans, to_decimal(first_size) * second_size * thirds_size
        )
        return in_one_class + in_two_classes + in_three_classes

    def n_mixed_triangles(self, residual_edges: DataFrame) -> Column:
        """Count triangles with one or two residual edges and the rest covered by large baskets.

        The ``ties`` column counts an item's residual neighbours in a class, and ``reach`` those linked to a class.
        Both sums count every triangle twice.
        """
        neighbor_classes = lookup_join(
            symmetrize_edges(residual_edges),
            self._classes.renamed("neighbor", "class"),
            ["neighbor"],
            "inner",
        )
        neighbor_counts = materialize(
            neighbor_classes.groupBy("vertex", "class").agg(F.count("*").alias("ties"))
        )
        two_hop_counts = materialize(
            inner_join(neighbor_counts, self._links, ["class"])
            .groupBy(
                "vertex",
                F.col("other").alias("class"),
                F.col("other_size").alias("size"),
            )
            .agg(F.sum("ties").alias("reach"))
        ).frame
        with_vertex_class = lookup_join(
            two_hop_counts,
            self._classes.renamed("vertex", "other"),
            ["vertex"],
            "inner",
        )
        closed_wedges = lookup_join(
            with_vertex_class, self._links, ["class", "other"], "left_semi"
        )
        n_one_residual = _scalar_sum(
            closed_wedges, to_decimal(F.col("reach")) * F.col("size")
        )
        n_two_residual = _scalar_sum(
            two_hop_counts.join(neighbor_counts.frame, ["vertex", "class"]),
            to_decimal(F.col("ties")) * (F.col("reach") - 1),
        )
        return (n_one_residual + n_two_residual) / 2


def _profile(
    residual_edges: ScratchTable, cliques: _CliqueGraph | None = None
) -> DataFrame:
    items = materialize(endpoints(residual_edges.frame).distinct())
    vertices = items.frame
    n_edges = F.lit(residual_edges.n_rows)
    n_triangles = F.col("triangles")
    if cliques:
        vertices = vertices.union(cliques.joined_items())
        n_edges += cliques.n_edges()
        n_triangles += cliques.n_triangles() + cliques.n_mixed_triangles(
            residual_edges.frame
        )
    return count_triangles(
        residual_edges.frame, size=GraphSize(items.n_rows, residual_edges.n_rows)
    ).select(
        vertices.distinct().agg(F.count("*")).scalar().alias("n_vertices"),
        n_edges.cast("long").alias("n_edges"),
        n_triangles.cast("long").alias("triangles"),
    )


def _item_classes(members: DataFrame, max_signature_size: int) -> ScratchTable:
    """Return ``item, class``, using the smallest item in each equivalence class as its id.

    An item in more than ``max_signature_size`` baskets gets a singleton class.
    """
    frequent_items = _keys_above_limit(members, "item", max_signature_size)
    signatures = materialize(
        lookup_join(
            members,
            frequent_items,
            ["item"],
            "left_anti",
            select_hot_keys(frequent_items.frame, ["item"], "count"),
        )
        .groupBy("item")
        .agg(F.sort_array(F.collect_list("basket")).alias("baskets"))
    ).frame
    class_ids = materialize(
        signatures.groupBy("baskets").agg(F.min("item").alias("class"))
    )
    singletons = frequent_items.frame.select("item", F.col("item").alias("class"))
    return materialize(
        lookup_join(signatures, class_ids, ["baskets"], "inner")
        .select("item", "class")
        .union(singletons)
    )


def _keys_above_limit(members: DataFrame, key: str, limit: int) -> ScratchTable:
    return materialize(members.groupBy(key).count().where(F.col("count") > limit))


def _pairs(members: DataFrame) -> DataFrame:
    """Expand baskets into distinct edges with ``src < dst``. Assumes the baskets are small."""
    return (
        members.groupBy("basket")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .select("items", F.posexplode("items").alias("index", "dst"))
        .select(F.explode(F.slice("items", 1, F.col("index"))).alias("src"), "dst")
        .distinct()
    )


def _is_same_class() -> Column:
    return (F.col("class") == F.col("other")).cast("int")


def _scalar_sum(df: DataFrame, value: Column) -> Column:
    return df.agg(total(value)).scalar()
