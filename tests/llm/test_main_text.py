"""Pages with unusual or broken markup; all of them are made up for the tests."""

from __future__ import annotations

import time

import pytest

from switchyard.llm.main_text import main_text

TEXT = "The harbour was quiet in the morning, and the boats came back before the rain began to fall on the town."


@pytest.mark.parametrize(
    "page",
    [
        f"<html><head><title>Name</title><meta charset=utf-8><p>{TEXT}</p></html>",
        f"<title>Name</title><p>{TEXT}",
        f"<head><title>Name</title>{TEXT}",
        f'<body><p class=x">{TEXT}</p></body>',
        f'<body><p class="x>{TEXT}</p><img alt="a > b"></body>',
        f"<body><p title='a > b' class=\"it's\">{TEXT}</p></body>",
        f'<body><p title="<b>x</b>">{TEXT}</p></body>',
    ],
)
def test_text_survives_odd_markup(page):
    assert main_text(page) == TEXT


@pytest.mark.parametrize("part", ['<a href="x ', "<a b='", "<!", "<a ", "<a =", "</a x='\""])
def test_time_grows_with_the_length_of_broken_markup(part):
    start = time.monotonic()
    main_text(f"<body><p>{TEXT}</p>" + part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 5
