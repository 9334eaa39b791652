"""Small synthetic datasets containing every table that the built-in queries read."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.brute import make_edge_case_graph
from tests.support import MAX, MIN, arrow_table, make_timestamp
from trisketch.sources.tables import SCHEMAS

# Ids are unsorted and non-contiguous. The row count is even so that medians fall between two values.
COEFFICIENTS = {
    "colorings": [(7, 8190, 0), (-2, 1237, 4099), (3, 1, 8190), (2**40, 5003, 17)],
    "sketch_hashes": [
        (5, 8190, 0, 1, 8190),
        (-1, 1237, 4099, 6011, 77),
        (2, 5003, 17, 911, 5323),
        (2**40, 389, 3, 7, 2),
    ],
}

# Synthetic input lines: some deliberately malformed, others unusual but valid.
MALFORMED_ITEMS = [
    None,
    "",
    " ",
    "7.0",
    "7e2",
    "0x1F",
    "7 7",
    "7L",
    "+",
    "\x007",
    "7\x1f",
    str(MAX + 1),
]
MALFORMED_ITEMS += ["\N{MINUS SIGN}7", "\N{ARABIC-INDIC DIGIT SEVEN}"]
UNUSUAL_VALID_ITEMS = [
    "007",
    "+7",
    " 7\t",
    "7\r",
    "\x0b7\x0c",
    "7\n",
    "-0",
    "0" * 3000 + "7",
    str(MIN),
    str(MAX),
]
MALFORMED_EDGES = [
    None,
    "",
    "src,dst",
    "# 1,2",
    "1",
    "1,",
    ",1",
    "1,2,3",
    '"1","2"',
    "1.0,2",
    "1\t2",
    "1,2\r3,4",
]
MALFORMED_EDGES += ["1,2\n3,4", f"1,{MAX + 1}", f"{MIN - 1},1", "9" * 5000 + ",1"]
MALFORMED_EDGES += [
    "\N{BYTE ORDER MARK}1,2",
    "\N{NO-BREAK SPACE}1,2",
    "1\N{FULLWIDTH COMMA}2",
]
UNUSUAL_VALID_EDGES = ["+1,002", " 2 ,\t3 ", "3,1\r", "3\r,4", "4,\n1"]


def write_empty_dataset(output_dir: Path) -> str:
    return write_dataset(output_dir, COEFFICIENTS)


def write_edge_case_dataset(output_dir: Path) -> str:
    rng = random.Random(1)
    return write_dataset(
        output_dir, {**COEFFICIENTS, **_graph_tables(rng), **_item_tables(rng)}
    )


def _graph_tables(rng: random.Random) -> dict[str, list[tuple]]:
    graph = make_edge_case_graph()
    endpoints = [*range(-5, 25), MIN, MAX, MIN, MAX, 12345, None]
    files = {
        "social.txt": [f"{u},{v}" for u, v in make_edge_case_graph(1)]
        + MALFORMED_EDGES
        + UNUSUAL_VALID_EDGES,
        "Social.txt": [f"{8 * u},{8 * v}" for u in range(9) for v in range(9)],
        "social.txt ": UNUSUAL_VALID_EDGES,
        "a/b=c 100%+é*.txt": ["\N{BYTE ORDER MARK}5,6", "1,2", "2,3"],
        "007": ["1\t2", None],
        "": ["1,2"],
    }
    lines = [(name, line) for name, content in files.items() for line in content]
    changed_edges = rng.sample(graph, 60) * 3 + [
        (rng.choice(endpoints), rng.choice(endpoints)) for _ in range(200)
    ]
    changes = [
        (
            change_id,
            make_timestamp(hours=rng.choice([1, 2.5, 2.5, 30, 47.99, 100])),
            *edge,
            rng.random() < 0.6,
        )
        for change_id, edge in enumerate(changed_edges)
    ]
    changes += [
        *rng.sample(changes, 20),
        (1000, make_timestamp(days=9), 5, 5, True),
        (1001, make_timestamp(days=-3), None, 1, False),
    ]
    rng.shuffle(changes)
    line_items = [(0, part) for part in range(280)] + [
        (rng.randrange(1, 60), rng.randrange(250, 320)) for _ in range(250)
    ]
    return {
        "graph_edges": graph,
        "edge_lines": rng.sample(
            [(3 * index - 50, *line) for index, line in enumerate(lines)], len(lines)
        ),
        "edge_changes": changes,
        "vertex_pairs": [
            (
                i,
                rng.choice(endpoints),
                rng.choice(endpoints),
                rng.choice([True, False, None]),
            )
            for i in range(200)
        ]
        + [(200 + i, MAX, MIN, True) for i in range(100)],
        "vertex_labels": [
            (vertex, rng.choice([True, False, None]))
            for vertex in (*range(60), MIN, 12345)
        ],
        "lineitem": [*line_items, (1, None), (70, None), (71, 999), (71, 999)],
    }


def _item_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def sample_item() -> int:
        edge_cases = [0, -7, 1, 10_000, 10_001, 14_000, 7 + 8191, 7 - 8191, MIN, MAX]
        return rng.choice(
            [7, int(rng.paretovariate(0.6)) % 20_000, rng.choice(edge_cases)]
        )

    hours = [0.5, 1.5, 2.5, 3, 9, 23.999, 24, 30, 80]
    items = [
        (sample_item(), rng.choice([1, 1, 2]), make_timestamp(hours=rng.choice(hours)))
        for _ in range(1500)
    ]
    items += [(value, 3, make_timestamp(hours=2.5)) for value in range(1, 61)] * 2
    items += [
        (None, 1, make_timestamp()),
        (None, 4, make_timestamp()),
        (MAX, 5, make_timestamp()),
        (42, -6, make_timestamp(days=-1)),
    ]
    lines = [
        (
            make_timestamp(seconds=rng.choice([1, 2, 2, 3, 5, 7.5]), hours=2),
            str(sample_item()),
        )
        for _ in range(900)
    ]
    lines += [
        (make_timestamp(seconds=3, hours=2), line)
        for line in MALFORMED_ITEMS + UNUSUAL_VALID_ITEMS
    ]
    lines += [
        (make_timestamp(days=-1), "-1"),
        (make_timestamp(seconds=4, hours=2), "junk"),
        (make_timestamp(days=1), "0"),
        (make_timestamp(days=2), None),
    ]
    rng.shuffle(lines)
    values = [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        1e300,
        -1e300,
        -0.5,
        -0.0,
        199.999,
        200.0,
    ]
    return {
        "stream_items": rng.sample(items, len(items)),
        "stream_lines": [(2 * index, *line) for index, line in enumerate(lines)],
        "probe_items": list(
            enumerate([None, None, 9999, *(sample_item() for _ in range(150))])
        ),
        "events": [
            (value,) for value in values + [rng.expovariate(1 / 60) for _ in range(400)]
        ],
    }


def write_dataset(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
