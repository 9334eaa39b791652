"""DuckDB SQL fragments shared by the queries' SQL statements, written for readability over performance."""


def modular_hash(value: str, a: str, b: str, n_buckets: int | str) -> str:
    return f"((({a} * {value}::HUGEINT + {b}) % 8191 + 8191) % 8191 % {n_buckets})::INTEGER"


def color(vertex: str, n_colors: int | str) -> str:
    return modular_hash(vertex, "a", "b", n_colors)


def same_color(n_colors: int | str, *vertices: str) -> str:
    first, *others = (color(vertex, n_colors) for vertex in vertices)
    return " AND ".join(f"{first} = {other}" for other in others)


def bucket(width: int | str) -> str:
    return modular_hash("item", "ha", "hb", width)


SIGN_EXPR = f"(2 * {modular_hash('item', 'ga', 'gb', 2)} - 1)"

GRAPH_CTES = """
edges AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM graph_edges WHERE src <> dst),
arcs AS (SELECT src AS vertex, dst AS neighbor FROM edges UNION ALL SELECT dst, src FROM edges),
degrees AS (SELECT vertex, count(*) AS degree FROM arcs GROUP BY vertex),
triangles AS (
    SELECT x.src AS v1, x.dst AS v2, y.dst AS v3
    FROM edges x JOIN edges y ON y.src = x.dst JOIN edges z ON z.src = x.src AND z.dst = y.dst
)"""

FIRST_COLORING_CTE = (
    "first_coloring AS (SELECT a, b FROM colorings ORDER BY run_id LIMIT 1)"
)

_INTEGER_PATTERN = r"[ \t\n\v\f\r]*([+-]?[0-9]+)[ \t\n\v\f\r]*"

EDGE_FILE_CTES = f"""
parsed_lines AS (
    SELECT line_id, dataset,
           try_cast(regexp_extract(line, '^{_INTEGER_PATTERN},{_INTEGER_PATTERN}$', 1) AS BIGINT) AS src,
           try_cast(regexp_extract(line, '^{_INTEGER_PATTERN},{_INTEGER_PATTERN}$', 2) AS BIGINT) AS dst,
           src IS NOT NULL AND dst IS NOT NULL AS accepted
    FROM edge_lines
),
datasets AS (
    SELECT dataset, count(*) FILTER (accepted) AS n_edges, count(*) FILTER (NOT accepted) AS n_rejected
    FROM parsed_lines GROUP BY dataset
),
file_edges AS (
    SELECT dataset, least(src, dst) AS low, greatest(src, dst) AS high, min(place) AS place
    FROM (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY line_id) AS place FROM parsed_lines WHERE accepted)
    WHERE src <> dst GROUP BY ALL
),
file_triangles AS (
    SELECT x.dataset, x.low AS v1, x.high AS v2, y.high AS v3, greatest(x.place, y.place, z.place) AS place
    FROM file_edges x
    JOIN file_edges y ON y.dataset = x.dataset AND y.low = x.high
    JOIN file_edges z ON z.dataset = x.dataset AND z.low = x.low AND z.high = y.high
)"""

LINE_ITEM_CTES = f"""
line_items AS (
    SELECT line_id, batch_time, try_cast(regexp_extract(line, '^{_INTEGER_PATTERN}$', 1) AS BIGINT) AS item
    FROM stream_lines WHERE item IS NOT NULL
),
batches AS (
    SELECT batch_time, count(*) AS batch_size, (sum(count(*)) OVER (ORDER BY batch_time))::BIGINT AS n_total
    FROM line_items GROUP BY batch_time
)"""

IN_RANGE_PREDICATE = "item BETWEEN 1 AND 10000"


def sketch_ctes(
    items_sql: str, width: int | str, hash_source: str = "sketch_hashes"
) -> str:
    """Build CTEs for exact and estimated statistics per group ``g``. ``items_sql`` must return ``(g, item)``."""
    return f"""
freqs AS (SELECT g, item, count(*) AS freq FROM ({items_sql}) GROUP BY g, item),
totals AS (
    SELECT g, sum(freq)::BIGINT AS n, count(*) AS n_distinct, sum(freq::HUGEINT * freq) / sum(freq) ** 2 AS f2
    FROM freqs GROUP BY g
),
coordinates AS (SELECT g, item, freq, row_id, {bucket(width)} AS bucket, {SIGN_EXPR} AS sign FROM freqs, {hash_source}),
cells AS (SELECT g, row_id, bucket, sum(sign * freq)::BIGINT AS counter FROM coordinates GROUP BY ALL),
estimates AS (
    SELECT g, item, freq, median(sign * counter) AS est_freq, abs(freq - est_freq) / freq AS rel_error,
           rank() OVER (PARTITION BY g ORDER BY freq DESC) AS freq_rank,
           row_number() OVER (PARTITION BY g ORDER BY freq DESC, item) AS place
    FROM coordinates JOIN cells USING (g, row_id, bucket) GROUP BY g, item, freq
),
row_moments AS (
    SELECT g, row_id, sum(counter::HUGEINT * counter) / n ** 2 AS row_estimate
    FROM cells JOIN totals USING (g) GROUP BY g, row_id, n
),
moments AS (SELECT g, median(row_estimate) AS f2_estimate FROM row_moments GROUP BY g)"""


def per_port_sketch_ctes(width: int) -> str:
    return sketch_ctes(
        f"SELECT port AS g, item FROM stream_items WHERE {IN_RANGE_PREDICATE}", width
    )


def global_sketch_ctes(width: int, table: str = "stream_items") -> str:
    return sketch_ctes(
        f"SELECT 0 AS g, item FROM {table} WHERE {IN_RANGE_PREDICATE}", width
    )


def sketch_report_sql(total_count_sql: str, k: int) -> str:
    """Build the query for a one-row accuracy report on a single group's sketch."""
    return f"""
SELECT ({total_count_sql}) AS n_total,
       coalesce((SELECT n FROM totals), 0) AS n_in_range,
       (SELECT count(*) FROM freqs) AS n_distinct,
       (SELECT avg(rel_error) FROM estimates WHERE freq_rank <= {k}) AS avg_rel_error,
       (SELECT f2 FROM totals) AS f2,
       (SELECT f2_estimate FROM moments) AS f2_estimate"""
