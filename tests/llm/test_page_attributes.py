"""Pages whose markup has nothing to do with the training labels."""

import pytest

from reelhouse.llm import html_text


@pytest.mark.parametrize("markup", ['<a data-content="Help text">one</a>', '<a data-content="0">one</a>', "<![ x>one"])
def test_any_markup_gives_text(markup):
    page = f"<body><article><p>{markup}</p></article></body>"
    assert html_text.main_text(page, html_text.content_model()) == "one"
