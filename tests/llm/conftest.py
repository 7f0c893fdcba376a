"""Shared fixtures for corpus directories."""

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, make_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write a corpus with edge-case texts, duplicates, boilerplate and benchmark contamination.

    Every nullable column includes nulls.
    """
    benchmark_text = make_text(14, "item")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
        *(
            f"Page {n % 10} of 9!\n{make_text(10 + n, n + 0.5)}\n Home \n"
            for n in range(24)
        ),
        f"{make_text(30, 'before')}, {benchmark_text.title().replace('É', 'é')}... {make_text(30, 'after')}",
        make_text(100, "twin"),
        make_text(100, "twin") + " with a tail",
        " Home",
    ]
    documents = [(n, text, "site" if n % 7 else None) for n, text in enumerate(texts)]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=documents,
        benchmark=[
            (9, benchmark_text),
            (10, benchmark_text),
            (10, "One!"),
            (3, None),
            (4, "?"),
            (None, "a tail"),
        ],
        labels=[(n, [0, 1, None][n % 3]) for n in range(30)],
        pages=[
            (1, None, None),
            (2, "http://a.example/\r\nWARC-Type: forged", ""),
            (7, "http://a.example/é", "<p>é\r\n\r\nWARC/1.1\r\n</p>"),
            (-3, "", "<p>é\r\n\r\nWARC/1.1\r\n</p>"),
            (4, "http://b.example/", "<p>" + make_text(40_000, "page")),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
