import pytest


@pytest.fixture
def documents(table):
    """Build a DataFrame from ``(doc_id, text)`` tuples or plain texts, which get their zero-based index as ID."""

    def create_df(*texts):
        rows = (
            text if isinstance(text, tuple) else (doc_id, text)
            for doc_id, text in enumerate(texts)
        )
        return table("doc_id long, text string", *rows)

    return create_df
