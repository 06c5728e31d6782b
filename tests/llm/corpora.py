"""Small synthetic test corpora, with text generated from random syllables."""

import random
import re

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng".split(),
    "de": "sch ein ich ung der ber che ten gen zu keit heit ä ö ü ß pf tz ver".split(),
    "ru": "ст но то на ен ов ни ра во ко ро по пр ер ос ал го ли".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "1234 5678 ... !!!",
    "no break em　wide\x1cfile\x85next \x00 nul",
    "😀 𝒜𝒷 é İß 漢字かな ﷽",
    "again and " * 40_000,
    "x" * 200_000,
]


def generate_words(seed, count, lang="en"):
    """Return a list of `count` synthetic words."""
    rng = random.Random(f"{seed} {lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document(doc_id, text, lang="en", source="web"):
    text = " ".join(text) if isinstance(text, list) else text
    return dict(
        doc_id=doc_id,
        text=text,
        lang=lang,
        source=source,
        n_chars=text and len(text) or 0,
    )


def make_edge_case_documents(first_id=9000):
    """Return rows covering edge-case texts, nulls in every column, and duplicate rows and IDs."""
    rows = [make_document(first_id + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate = make_document(first_id + 100, generate_words("repeated", 70))
    return [
        *rows,
        duplicate,
        dict(duplicate),
        make_document(first_id + 100, generate_words("same id", 70)),
        make_document(None, generate_words("no id", 70)),
        make_document(
            first_id + 101, generate_words("no labels", 70), lang=None, source=None
        ),
        dict.fromkeys(DOCUMENT_SCHEMA.names),
    ]


def make_documents_df(spark, rows, clashing=()):
    """Build a multi-partition documents DataFrame with an extra column per name in `clashing`."""
    table = pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
    for name in clashing:
        table = table.append_column(name, pa.array(["mine"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def collect_rows(df):
    return df.toArrow().to_pylist()
