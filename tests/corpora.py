"""Small test datasets. All reviews, accounts and malformed lines here are synthetic."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "reviews": "review_id:int64 reviewer_id product_id category review_text rating:int32"
    " helpful_votes:int32 reviewed_at:timestamp[us] received_at:timestamp[us]",
    "review_lines": "line_id:int64 source_file line received_at:timestamp[us]",
    "count_lines": "line_id:int64 shard_id:int64 line",
    "review_edits": "edit_id:int64 review_id:int64 edit_kind category review_text"
    " edited_at:timestamp[us] received_at:timestamp[us]",
    "stopword_lines": "line",
    "category_departments": "category department",
    "documents": "doc_id:int64 text lang",
    "labels": "doc_id:int64 quality:int32 toxic:int32",
}

START = datetime(2022, 1, 1)

EDGE_CASE_REVIEW_LINES = [
    "",
    " \t ",
    "\xa0",
    "{}",
    "null",
    "42",
    '"text"',
    '""',
    "[]",
    '[{"category": "Toy"}]',
    '{"category": "Toy"',
    '{"category": "Toy",}',
    "{'category': 'Toy'}",
    '{"category": "Toy"} junk',
    '{"category": "Toy"}]',
    '{"category": "Toy"},',
    '{"category": "Toy"}{"category": "Book"}',
    '{"category": "Toy"},{"category": "Book"}',
    '{"category": "Toy"},{"checksum": "0"}]}',
    '{}],"items":[{},{"category": "Toy"}',
    '{"category": "Toy", "reviewText": "bad \\q escape"}',
    '{"category": "Toy", "reviewText": "raw\ttab"}',
    '{"category": "Toy", "rating": 01}',
    '{"category": "Toy", "rating": +Infinity}',
    '{"Category": "Toy", "reviewText": "wrong case"}',
    '{"category": "", "reviewText": "no label"}',
    '{"category": 0}',
    '{"category": true}',
    '{"category": NaN}',
    '{"category": ["Toy"]}',
    '{"category": "Toy", "category": null}',
    '{"shelf": {"category": "Toy"}}',
    '{"category": "0", "reviewText": "zero is a label"}',
    '{"category": 1, "category": "Toy", "reviewText": "first", "reviewText": "last"}',
    '{"c\\u0061tegory": "T\\u006fy", "reviewText": "escaped \\ud83c\\udfb2\\ud83c\\udfb2\\nnames"}',
    ' {"category": "Toy", "reviewText": "A+Item -INFO", "rating": NaN, "x": -Infinity}\t',
    '{"category": "Book", "reviewText": 12, "shelf": {"a": 1, "a": 2}}',
    '{"category": "Book", "reviewText": ["not", "text"]}',
    '{"category": "Book", "reviewText": false}',
    '{"category": "tab\\tand \\"quote\\"", "reviewText": "awkward label"}',
]

EDGE_CASE_COUNT_LINES = [
    "",
    "[]\t3",
    '"n"\t3',
    '["n"]',
    '["n"]\t',
    '["n"]\t1.5',
    '["n"]\t007',
    '["n"]\t3\t4',
    '["n"] junk\t3',
    '["N"]\t3',
    '["c"]\t3',
    '["c", 5]\t3',
    '["c", null]\t3',
    '["t", "short"]\t3',
    '["t", "cut',
    '["t", "bad \\q", "Toy"]\t3',
    '["t", "plot", "Book"]\tmany',
    '["x", "plot", "Book"]\t3',
    "['n']\t3",
    '[ "t" , "pl\\u006ft" , "Book" , "extra" ]\t2',
    '["t", "orphan", "Unsized"]\t4',
    '["t", "zero", "Toy"]\t0',
    '["t", "toomany", "Toy"]\t450',
    '["c", "Toy", "extra"]\t1',
]

_CATEGORIES = [
    "Book",
    "Toy",
    "Music",
    "book",
    "Toy ",
    "Étagère, & Co",
    "Ｚ",
    "\U0001f3b2",
]
_WORDS = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in "nprst"]
_EDGE_CASE_WORDS = [
    "İstanbul",
    "ΟΔΟΣ",
    "it’s",
    "a<b>",
    "ab٣cd",
    "ｇｒ",
    "😀😀",
    "😀",
    "x",
    "THE",
]


def write_tables(data_dir, **tables):
    """Write all tables to Parquet from lists of dicts; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in SCHEMAS.items():
        fields = [column.partition(":") for column in columns.split()]
        schema = pa.schema([(field, dtype or "string") for field, _, dtype in fields])
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_rows(data_dir, table):
    """Read a table from a data directory as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_reviews(*labelled_texts):
    """Build review rows from ``(category, text)`` pairs, with IDs starting at 1."""
    return [
        {
            "review_id": review_id,
            "category": category,
            "review_text": text,
            "received_at": START,
        }
        for review_id, (category, text) in enumerate(labelled_texts, start=1)
    ]


def _random_labelled_text(rng):
    category_index = rng.choices(range(len(_CATEGORIES)), [12, 8, 6, 1, 1, 3, 1, 1])[0]
    words = rng.choices(_WORDS, [1 / (1 + rank) for rank in range(len(_WORDS))], k=8)
    words += rng.choices(_WORDS[20 * category_index :][:20], k=4) + rng.choices(
        _EDGE_CASE_WORDS
    )
    text = "".join(
        word + rng.choice([" ", " ", ", ", "\n", "\xa0", "-3-"]) for word in words
    )
    category = rng.choices([_CATEGORIES[category_index], None, ""], [20, 1, 1])[0]
    return category, rng.choices([text, None, "", "1 2 x the"], [30, 1, 1, 1])[0]


def _edge_case_reviews(rng):
    rows = []
    for review_id in range(-40, 200):
        category, text = _random_labelled_text(rng)
        reviewed_at = START + timedelta(
            days=rng.choice([*range(150), *range(400, 460)]), hours=23
        )
        delay = timedelta(
            hours=rng.choice([-5, 1, 1, 1, 168]), microseconds=rng.choice([0, 1])
        )
        rows.append(
            {
                "review_id": review_id,
                "reviewer_id": rng.choice(
                    [None, "", "spammer", f"account{rng.randrange(60)}"]
                ),
                "product_id": rng.choice(
                    [None, "", "hit", "hit", f"item{rng.randrange(30)}"]
                ),
                "category": category,
                "review_text": text,
                "rating": rng.choice([None, 0, 1, 2, 3, 4, 5, 5, 10]),
                "helpful_votes": rng.choice([None, -1, 0, 0, 1, 7]),
                "reviewed_at": None if review_id % 17 == 0 else reviewed_at,
                "received_at": reviewed_at + delay,
            }
        )
    rows[1].update(category="Silent", review_text=None)
    rows[2].update(category=" ", review_text=" ".join(word + "o" for word in _WORDS))
    rows[3].update(review_id=2**63 - 1, category="Toy", review_text="ban ban bap flood")
    rows[4].update(review_id=-(2**63))
    return rows + rng.choices(rows, k=20) + [rows[3]] * 120


def _edge_case_edits(rng):
    rows = []
    for edit_id in rng.sample(range(1000), 150):
        kind = rng.choices(["upsert", "delete", "flag", "DELETE"], [6, 3, 1, 1])[0]
        category, text = (
            _random_labelled_text(rng) if kind == "upsert" else (None, None)
        )
        rows.append(
            {
                "edit_id": edit_id,
                "review_id": rng.choice(
                    [7, rng.randrange(150, 220), rng.randrange(150, 220)]
                ),
                "edit_kind": kind,
                "category": category,
                "review_text": text,
                "edited_at": START + timedelta(days=rng.randrange(4)),
                "received_at": START + timedelta(days=rng.randrange(90)),
            }
        )
    return rows + rng.choices(rows, k=15)


def _edge_case_count_lines(rng):
    lines = [(1, line) for line in EDGE_CASE_COUNT_LINES] + [(4, "unreadable")]
    for shard in (1, 2, 3):
        keys = [
            ["t", term, name]
            for name in _CATEGORIES[:4]
            for term in rng.sample(_WORDS, 40)
        ]
        records = [(key, rng.randint(1, 90)) for key in keys + keys[:2]]
        records += [
            (["c", name], 200) for name in _CATEGORIES[: 3 if shard == 3 else 4]
        ]
        records += [(["n"], 800)] * (shard != 3)
        lines += [(shard, f"{json.dumps(key)}\t{count}") for key, count in records]
    return [
        {"line_id": line_id, "shard_id": shard, "line": line}
        for line_id, (shard, line) in enumerate(lines)
    ]


def edge_case_tables():
    """Build tables with nulls, duplicates, a hot key, unmatched labels, gaps and corrupt lines."""
    rng = random.Random(7)
    texts = [_random_labelled_text(rng) for _ in range(150)]
    lines = [
        json.dumps({"category": category, "reviewText": text})
        for category, text in texts
    ]
    departments = {
        "Book": "Media",
        "Music": "Media",
        "Toy": "Play",
        "book": "",
        "Unsized": "Lost",
    }
    return {
        "reviews": _edge_case_reviews(rng),
        "review_edits": _edge_case_edits(rng),
        "count_lines": _edge_case_count_lines(rng),
        "review_lines": [
            {
                "line_id": i,
                "source_file": f"in/{i % 7} %.jsonl",
                "line": line,
                "received_at": START,
            }
            for i, line in enumerate(lines + EDGE_CASE_REVIEW_LINES + lines[:9])
        ],
        "stopword_lines": [
            {"line": line}
            for line in ["the", "The", " bar\t", "\xa0bes", "", " ", "x", "don't"]
        ],
        "category_departments": [
            {"category": category, "department": name}
            for category, name in departments.items()
        ],
        "documents": [
            {"doc_id": i, "text": text, "lang": lang}
            for i, (lang, text) in enumerate(texts)
        ],
        "labels": [
            {
                "doc_id": i,
                "quality": rng.choice([0, 1, 2, None]),
                "toxic": rng.choice([0, 1, None]),
            }
            for i in range(50, 200)
        ],
    }
