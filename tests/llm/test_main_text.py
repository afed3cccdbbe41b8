"""Articles of pages without article elements."""

import pytest

from eventlens.llm.main_text import main_text, trained

LONG = "The river rose again last night and by morning the lower fields lay under water, so the farmers moved their sheep to the ridge."
MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul>"


@pytest.mark.parametrize("count", [1, 2, 5])
@pytest.mark.parametrize("attributes", ["", " class='story share-enabled'", " id=content"])
def test_plain_articles_lose_nothing(count, attributes):
    page = f"<body>{MENU}<div{attributes}>{f'<p>{LONG}</p>' * count}</div>{MENU}</body>"
    assert main_text(page) == " ".join([LONG] * count)


def test_link_lists_are_left_out():
    links = "".join(f"<a href='/{i}'>{LONG[:40]}</a> " for i in range(4))
    assert main_text(f"<div><p>{LONG}</p><p>{links}</p><p>{LONG}</p></div>") == f"{LONG} {LONG}"


def test_parts_around_an_article_are_left_out():
    assert main_text(f"<div class='share'><p>{LONG}</p></div><div class=comments><p>{LONG}</p></div>") == ""


def columns(tree):
    return {tree[0]} | columns(tree[2]) | columns(tree[3]) if isinstance(tree, tuple) else set()


def test_the_tree_looks_at_link_density():
    assert 1 in columns(trained())
