import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, make_document_rows, generate_text

_BENCHMARK_TEXT = generate_text("item", 30)
_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 10 + 7 * seed) for seed in range(12)),
    "a b c d e f g h i",
    "a b c d e a b c d e " + generate_text("fifth", 40),
    "a b c d e a b c d e " + generate_text("over a fifth", 39),
    "z z z z z z",
    "same\nsame\n\n \n \nsame \nsame\r\n# * $ % & | < >",
    "UNDER the MIT-License; cc-by-nc-sa, (cc by nc) Apache License, Version 2.0 écc by nc",
    "under the mit licenses apache license version 20",
    _BENCHMARK_TEXT.upper(),
    f"{generate_text('before', 230)} {' '.join(_BENCHMARK_TEXT.split()[5:18])}, {generate_text('after', 17)}",
    f"{generate_text('before', 230)} {' '.join(_BENCHMARK_TEXT.split()[5:18])}, {generate_text('after', 18)}",
    " ".join(_BENCHMARK_TEXT.split()[:12]),
    "Short ITEM short item, short",
    "item la la la la",
]
_BENCHMARK_ITEMS = [
    (10, _BENCHMARK_TEXT),
    (9, _BENCHMARK_TEXT),
    (2, "short item"),
    (2, "la la"),
    (3, ""),
    (4, None),
    (5, "?"),
]
_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "x://net/",
        "http://net",
        "http://a.NET?q=/en/",
    ),
    *(
        "http://Example.net/en/",
        "http://example.net/EN/",
        "http://example.net/en",
        "http://.net/",
    ),
    *(
        "http://badexample.net/en/",
        "http://a.b.example.com/de/x#y",
        "http://example.com//de/",
    ),
    *("http://É.org/fr/é", "http://example.net:80/en/", "a?b://org/fr/\n"),
    "http://x.com/a://y.net/",
]


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    """Return a directory of corpus tables covering the operators' boundary conditions."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": ("doc_id text lang source n_chars", make_document_rows(_TEXTS)),
        "labels": (
            "doc_id quality",
            [(0, 0), (1, None), (9, 1), (10, 1), (11, 1), (999, 0)],
        ),
        "benchmark": ("item_id text", _BENCHMARK_ITEMS),
        "pages": ("page_id url", list(enumerate(_URLS))),
        "conversations": (
            "conv_id turn role text",
            [(0, 0, "user", "A made-up turn.")],
        ),
    }
    for name, (columns, rows) in tables.items():
        arrow_table = pa.table(dict(zip(columns.split(), map(list, zip(*rows)))))
        pq.write_table(arrow_table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)
