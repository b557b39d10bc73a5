import pytest

from gaugeworks.llm import relations


@pytest.fixture(params=["broadcast", "shuffle"])
def join_route(request, monkeypatch):
    """Run a test with the default thresholds, then with low ones that force shuffle joins and hot key handling."""
    if request.param == "shuffle":
        monkeypatch.setattr(relations, "BROADCAST_ROWS", 2)
        monkeypatch.setattr(relations, "HOT_KEY_ROWS", 3)
