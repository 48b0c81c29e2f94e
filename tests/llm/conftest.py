from collections import defaultdict

import pytest

from kpiloom.llm.workspace import Workspace


@pytest.fixture
def stored_rows(monkeypatch):
    """Return a function that starts recording intermediate table row counts by name prefix."""

    def track_row_counts(*prefixes: str) -> dict[str, list[int]]:
        original_save = Workspace.save
        row_counts = defaultdict(list)

        def save_and_count(workspace, df, name):
            saved_df = original_save(workspace, df, name)
            for prefix in filter(name.startswith, prefixes):
                row_counts[prefix].append(saved_df.count())
            return saved_df

        monkeypatch.setattr(Workspace, "save", save_and_count)
        return row_counts

    return track_row_counts
