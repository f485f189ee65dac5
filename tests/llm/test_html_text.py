"""Hidden icons in and around articles, and very long pages. All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from clickweave.llm import html_text

ICON = '<i class="icon" aria-hidden="true"></i>'
STORY = "<p>The first paragraph of a story that goes on for some words.</p><p>And the second one, which ends it well enough.</p>"
PLAIN = "The first paragraph of a story that goes on for some words.\nAnd the second one, which ends it well enough."


@pytest.mark.parametrize("before", [
    f"<span>{ICON}</span>", ICON, '<span hidden>Menu <span>more</span></span>', '<div><span aria-hidden="true">never closed</div>',
    '<a href="/" aria-hidden="true"><div>Logo</div></a>', '<img aria-hidden="true">'])
def test_hidden_icons_before_an_article(before):
    assert html_text.main_text(f"<body>{before}<article>{STORY}</article></body>") == PLAIN


def test_hidden_icons_do_not_split_a_paragraph():
    page = STORY.replace("story", f'{ICON}story<span style="display:none">x <b>y</b></span>')
    assert html_text.main_text(f"<article>{page}</article>") == PLAIN


@pytest.mark.parametrize("block", [STORY, "<p>Some few words</p><p><a>a link</a></p>"])
def test_a_page_of_twenty_thousand_blocks_takes_little_time(block):
    page, begin = f"<body><div>{block * 10_000}</div></body>", time.process_time()
    html_text.main_text(page)
    assert time.process_time() - begin < 10
