"""Small input tables of edge-case values.

All IDs, names and texts are synthetic, and many are intentionally malformed.
"""

import random

VECTOR_SIZE = 32
NAN, INFINITY = float("nan"), float("inf")

# U+FF5A sorts before the emoji by code point, but after it in UTF-16.
PACKAGES = [
    "",
    "a",
    "A",
    "a ",
    "ｚ",
    "🎲",
    "a,b",
    '"q"',
    r"\N",
    *(f"p{n}" for n in range(24)),
]
NAMES = [
    *(
        None,
        "",
        " ",
        " padded  name ",
        "tab\tname",
        "line\nbreak",
        "cr\r\nlf",
        "sep\x01name",
    ),
    *(
        '"quoted"',
        'mid"quote',
        "back\\slash\\",
        r"\N",
        "a: b, c",
        "#hash",
        "🎲 ｚ",
        "map map road",
    ),
    *(f"app{n} map" for n in range(6)),
]
VALID_DEVICE_IDS = [f"00123456789{n:04d}" for n in range(12)]
INVALID_DEVICE_IDS = [
    None,
    "",
    "unknown",
    "0" * 15,
    "1" * 14,
    "1" * 16,
    "1" * 14 + "\n",
    "１" * 15,
]
INVALID_DEVICE_IDS += ["1234567e1234567", "🎲" * 15, " " + "1" * 14]
TIMESTAMPS = [None, "", "1496275200000", "2017/05/30 10:00:00", "1970-01-01 00:00:00"]
TIMESTAMPS += [
    f"2017-05-{day} 0{hour}:00:00" for day in range(25, 32) for hour in range(5)
]
LOG_DAYS = [
    20170517,
    20170524,
    20170525,
    20170529,
    20170530,
    20170531,
    20170601,
    20170602,
]
INVALID_DAYS = [20170532, 20170229, 0, -1, 2017051, 201705250]
SNAPSHOT_DAYS = [20170525, 20170530, 20170531, 20170601, 20170602]
NUMERIC_STRINGS = [
    *["1"] * 24,
    "01",
    "1.0",
    "+1",
    "1e0",
    "1f",
    "1d",
    "0x1p0",
    "11",
    "1.5",
    "NaN",
    "",
    None,
]
SAMPLE_WORDS = [
    "map",
    "road",
    "Map",
    "é",
    "é",
    "🎲",
    "ｚ",
    "a\tb",
    *(f"w{n}" for n in range(14)),
]
MALFORMED_TOKENS = [
    "",
    "w",
    "w_",
    "_NN",
    "__NN",
    "w__NN",
    "w_x_NN",
    "w_nn",
    "___",
    "w_NN\n",
    "_SENT",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "device_log": _generate_device_log(rng),
        "app_catalog": _generate_app_catalog(rng),
        "store_log": _generate_store_log(rng),
        "store_apps": _generate_store_apps(rng),
        "package_map": _generate_package_map(rng),
        "app_descriptions": _generate_descriptions(rng),
        "package_vectors": _generate_vectors(rng, [*PACKAGES[:-3], "unlisted"]),
        "word_vectors": _generate_vectors(rng, SAMPLE_WORDS[:-2]),
    }


def _generate_device_log(rng: random.Random) -> list[tuple]:
    def make_row(device_id: str | None) -> tuple:
        package = rng.choice(
            [*PACKAGES, *PACKAGES[:9], None, f"rare{rng.randrange(30)}"]
        )
        day = rng.choice(LOG_DAYS * 6 + INVALID_DAYS)
        return (
            device_id,
            package,
            rng.choice([1] * 7 + [3, 3, 2, None]),
            rng.choice(TIMESTAMPS),
            day,
        )

    rows = [
        make_row(rng.choice(VALID_DEVICE_IDS + INVALID_DEVICE_IDS)) for _ in range(600)
    ]
    rows += [make_row("0" * 15) for _ in range(3600)]
    rows += [("copier", "a", 1, TIMESTAMPS[-1], 20170530)] * 1001 + [
        ("once", "a", 1, "", 20170601)
    ]
    rng.shuffle(rows)
    return rows


def _generate_app_catalog(rng: random.Random) -> list[tuple]:
    categories = [None, -1, 0, 1, 1, 13, 14, 14, 31, 32, 33, 34, 34, 34, 50, 51]
    rows = [
        (package, rng.choice(NAMES), rng.choice(categories), day)
        for day in SNAPSHOT_DAYS
        for package in [*PACKAGES, None]
        for _ in range(rng.choice([0, 1, 1, 1, 2, 2, 3]))
    ]
    return rows + rows[::9]


def _generate_store_log(rng: random.Random) -> list[tuple]:
    def make_row() -> tuple:
        attributes = {
            "appid": rng.choice([*map(str, range(14)), "01", "", "null", None]),
            "status": rng.choice(NUMERIC_STRINGS),
            "type": rng.choice(NUMERIC_STRINGS),
            "_page_": rng.choice(["detail"] * 6 + ["Detail", "detail ", None]),
        }
        sampled_attributes = [
            entry for entry in attributes.items() if rng.random() < 0.95
        ]
        return (
            rng.choice([None, "", *["busy"] * 6, *"uvwxyz"]),
            rng.choice(TIMESTAMPS),
            rng.choice(
                ["install_status", "update_page_params"] * 5 + ["INSTALL_STATUS", None]
            ),
            rng.choice(
                ["com.example.store"] * 6 + ["com.example.games"] * 2 + ["other", None]
            ),
            rng.choice(VALID_DEVICE_IDS * 4 + INVALID_DEVICE_IDS),
            rng.choice([sampled_attributes] * 20 + [[], None]),
            rng.choice(LOG_DAYS * 6 + INVALID_DAYS),
        )

    rows = [make_row() for _ in range(4000)]
    return rows + rows[::20]


def _generate_store_apps(rng: random.Random) -> list[tuple]:
    rows = [
        (str(app), rng.choice(NAMES), rng.choice([1, 2] * 4 + [3, None]), day)
        for day in SNAPSHOT_DAYS
        for app in range(13)
    ]
    return rows + rows[::5]


def _generate_package_map(rng: random.Random) -> list[tuple]:
    packages = [None, 9, 10, *range(5_000_000_000, 5_000_000_015)]
    rows = [
        (app, rng.choice(packages), rng.choice([1] * 8 + [0, 2, None]), day)
        for day in SNAPSHOT_DAYS
        for app in [*map(str, range(14)), None]
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
    ]
    return rows + rows[::7]


def _generate_descriptions(rng: random.Random) -> list[tuple]:
    def make_text(length: int) -> str:
        tags = ["NN"] * 5 + ["NNS", "NN_", "NNS__", "NNP", "VB", "SENT", "SENT_"]
        valid_tokens = [f"{word}_{tag}" for word in SAMPLE_WORDS for tag in tags]
        return " ".join(
            rng.choice(valid_tokens + MALFORMED_TOKENS * 3) for _ in range(length)
        )

    texts = [
        None,
        "",
        "  ",
        "no tags here",
        "go_VB ._SENT",
        "map_NN",
        "map_NN map_NNS map_NN",
    ]
    texts += [
        "map_NN road_NN",
        "map_NN ._SENT road_NN ._SENT ._SENT w1_NN",
        make_text(3000),
    ]
    texts += [make_text(25)] * 14 + [make_text(rng.randrange(3, 60)) for _ in range(30)]
    packages = [*PACKAGES, None, "unlisted"]
    return [(3 * i - 5, rng.choice(packages), text) for i, text in enumerate(texts)]


def _generate_vectors(rng: random.Random, keys: list[str]) -> list[tuple]:
    def make_vector() -> list[float]:
        return [rng.gauss(0, 1) for _ in range(VECTOR_SIZE)]

    base = make_vector()
    edge_cases = [
        None,
        [],
        base[:16],
        [*base, 1.0],
        [0.0] * VECTOR_SIZE,
        [-0.0] * VECTOR_SIZE,
    ]
    edge_cases += [
        [invalid_value, *base[1:]] for invalid_value in (NAN, -INFINITY, None)
    ]
    edge_cases += [[x * scale for x in base] for scale in (1, 1, 1, 2, -1, 2.0**-100)]
    edge_cases += [[1.0] + [0.0] * 31, [-1e-8, 1.0] + [0.0] * 30]
    vectors = [make_vector() for _ in keys[len(edge_cases) :]] + edge_cases
    return list(zip(keys, vectors))
