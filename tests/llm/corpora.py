"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

SYLLABLES = {
    "aa": "ka lo mi ne ru sa ti vo".split(),
    "bb": "brü sch ßen tzä pfö ung heit".split(),
    "cc": "да ни ло ве ру ши то".split(),
}
# Output and intermediate column names used by the operators, added as extra columns to test for collisions.
CONFLICTING_COLUMN_NAMES = (
    "digest bytes copies text_id start end words n_words kept score spans removed_spans hit_spans item_id item_ids "
    "hash label base n_tokens token_ids component_id n_shingles lang_pred held_out payload record_type attempts"
).split()


def generate_text(seed, word_count, lang="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(word_count)
    )


def replace_random_words(text, seed, edit_count):
    """Return the text after ``edit_count`` random word replacements."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(edit_count):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1) + "x"
    return " ".join(words)


def make_edge_case_items():
    texts = [
        generate_text("item", 30),
        generate_text("short", 7),
        "Zork, frobozz!",
        "Plugh",
        generate_text("ten", 10),
        "",
        None,
        "?!",
    ]
    extra_rows = [
        (0, texts[0]),
        (100, texts[0].upper()),
        (1, generate_text("again", 12)),
        (None, generate_text("nameless", 12)),
    ]
    return [*enumerate(texts), *extra_rows, (20, "ho " * 12)]


def make_edge_case_documents():
    """Return (id, text, language) rows covering edge cases such as nulls, duplicates and Unicode."""
    base = generate_text("base", 200)
    passage = generate_text("passage", 90)
    item = generate_text("item", 30)
    texts = [
        None,
        None,
        "",
        "",
        " \t\n",
        "12345 -- 678",
        "one",
        "One",
        "two  words",
        "two\twords",
        "\x00\x00 \x00",
    ]
    texts += [
        base,
        base,
        base.upper(),
        base.replace(" ", "\n"),
        *(replace_random_words(base, n, n % 7) for n in range(14)),
    ]
    texts += [
        f"{generate_text(n, 30 + n)} {passage} {generate_text(-n - 1, 20)}"
        for n in range(4)
    ]
    texts += [
        f"{generate_text('self', 80)}\n{generate_text('self', 80)}\n\n{generate_text('tail', 5)}",
        "ho " * 500,
        "x" * 3000,
        "é" * 450,
    ]
    texts += [
        f"{generate_text(n, 25)} {' '.join(item.split()[n : n + 9 + n % 3])}, {generate_text(n + 50, 9)}"
        for n in range(10, 16)
    ]
    texts += [
        item.title(),
        f"a {generate_text('short', 7)} b",
        "zork FROBOZZ zork",
        "plugh",
        "ÉPLUGH",
        generate_text("ten", 10),
    ]
    texts += [
        generate_text("nameless", 12),
        f"{generate_text('again', 12)} {item}",
        generate_text("long", 60_000) + " " + passage,
    ]
    texts += ["CC BY cc-by, CC  BY-NC. The MIT License; Apache license!"]
    texts += ["GNU general public", "gnu general public licenses"]
    texts += [
        f"{generate_text(1, 62)} GNU General Public License, version 3 {generate_text(2, 70)} mit\nlicense",
        "#* $% &| <>",
    ]
    texts += [
        "it's <|endoftext|>we'll  \n\n go on and\x1con ՘'s 😀👩‍👩‍👧 漢字 ΟΔΟΣ K"
    ]
    rows = [(3 * index + 1, text, "aa") for index, text in enumerate(texts)]
    rows += [
        (1000 + n, generate_text(n, 40, lang), lang if n % 9 else None)
        for n, lang in enumerate(["bb", "cc"] * 12)
    ]
    duplicate_text = generate_text("twice", 120)
    rows += [(None, base, "aa"), (None, generate_text("alone", 50), None)]
    return [*rows, (7, generate_text(7, 45), "aa"), *[(2, duplicate_text, "aa")] * 2]


def make_edge_case_pages():
    large = f"<p>{generate_text('page', 60)}é</p>"
    small = "<p>small</p>"
    bodies = [
        large,
        large,
        None,
        "",
        small,
        small,
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        generate_text("big", 40_000),
    ]
    bodies += ["WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 5]
    rows = [
        (50 - index, f"https://site.example/{index}", body)
        for index, body in enumerate(bodies)
    ]
    rows += [
        (60, None, large),
        (None, "https://site.example/a b\r\nc: ü", large),
        (None, None, "y" * 200),
    ]
    return [*rows, rows[0]]


def write_tables(folder, documents=(), items=(), pages=()):
    """Write the three tables, each with extra columns whose names collide with those the operators use."""
    documents = [
        (*row, "site" if row[0] else None, row[1] and len(row[1]) or None)
        for row in documents
    ]
    tables = {
        "documents": (DOCUMENT_SCHEMA, documents),
        "benchmark": (BENCHMARK_SCHEMA, items),
        "pages": (PAGE_SCHEMA, pages),
    }
    for name, (schema, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        for column in [
            *(
                column
                for column in CONFLICTING_COLUMN_NAMES
                if column not in schema.names
            ),
            "with.dot",
        ]:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, Path(folder, f"{name}.parquet"))
    return str(folder)


def read_rows(folder, table, *columns):
    rows = pq.read_table(
        Path(folder, f"{table}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def make_documents_df(spark, texts):
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
    )
    return spark.createDataFrame(table).repartition(3, "doc_id")


def collect_column(df, name):
    return [row[name] for row in df.orderBy("doc_id").collect()]
