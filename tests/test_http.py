"""Live fetching with a made-up transport and a recorded sleep: no network, no server."""

from __future__ import annotations

import json


class ScriptedTransport:
    """Answers each URL with the next scripted response; made up for the test."""

    def __init__(self, script):
        self.script = script
        self.calls = {}

    def __call__(self, url):
        n = self.calls.get(url, 0)
        self.calls[url] = n + 1
        answers = self.script.get(url, [(None, None)])
        return answers[min(n, len(answers) - 1)]


def _body(pages, records):
    return json.dumps([{"page": 1, "pages": pages}, records])


def test_responses_are_handed_on_by_size(monkeypatch):
    import pandas as pd

    from annalist.sources import http

    monkeypatch.setattr(http, "FLUSH_CHARS", 100)
    body = _body(3, []) + " " * 60
    pages = http._fetch_pages(lambda url: (200, body), None, (1.0,), 3)
    sizes = [len(f) for f in pages(iter([pd.DataFrame({"request_seq": [1, 2], "url": ["h?page=1", "h?page=1"]})]))]
    assert sum(sizes) == 6 and max(sizes) == 2
    documents = http._fetch_documents(lambda url: (200, body), None, (1.0,), 3)
    requests = pd.DataFrame({"_seq": range(5), "id_bank": ["a"] * 5, "url": ["h"] * 5})
    assert [len(f) for f in documents(iter([requests]))] == [2, 2, 1]


def test_waits_are_one_then_two_seconds():
    import pandas as pd

    from annalist.sources.http import _fetch_pages

    waits = []
    script = {"h/a?page=1": [(500, "e"), (502, "e"), (200, _body(1, []))],
              "h/b?page=1": [(429, "e")]}
    run = _fetch_pages(ScriptedTransport(script), waits.append, (1.0, 2.0), 3)
    out = pd.concat(run(iter([pd.DataFrame({"request_seq": [1, 2], "url": ["h/a?page=1", "h/b?page=1"]})])))
    assert waits == [1.0, 2.0, 1.0, 2.0]
    assert list(out["attempt"]) == [1, 2, 3, 1, 2, 3]
