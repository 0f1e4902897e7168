"""Fake web and model clients. Both log each request to a file so that tests can count requests."""

import os
import re
import sys
import time
from dataclasses import dataclass
from pathlib import Path

from pyspark import cloudpickle

from rosterloom.sources.model_service import Reply
from rosterloom.sources.web import Response

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class RequestLog:
    path: Path

    def note(self, *request):
        with self.path.open("a") as file:
            file.write(" ".join((str(time.time()), *request)) + "\n")

    def entries(self):
        return [line.split() for line in self.path.read_text().splitlines()]

    def requests(self):
        return [" ".join(request) for _, *request in self.entries()]


@dataclass
class FakeWeb(RequestLog):
    pages: dict

    def __call__(self, url):
        self.note(url)
        if "slow" in url:
            raise TimeoutError
        if url not in self.pages:
            return Response(404, None, b"gone")
        return Response(200, "text/html", self.pages[url].encode("cp1252"))


@dataclass
class FakeModel(RequestLog):
    """Fake model client that responds with "Fit Alto" unless a failure is configured.

    ``failures`` maps "<site> <model>" to an error message to raise, None for a reply with no text,
    or ``CRASH`` to kill the worker process.
    """

    CRASH = "the worker dies"

    failures: dict

    def __call__(self, model, prompt):
        site = re.search(r"http://(\w+)", prompt)[1]
        self.note(site, model)
        if f"{site} {model}" not in self.failures:
            return Reply(f"{site}: Fit Alto", "STOP", len(prompt), 3)
        if self.failures[f"{site} {model}"] == self.CRASH:
            os._exit(1)
        if error := self.failures[f"{site} {model}"]:
            raise RuntimeError(error)
        return Reply(None, "SAFETY")


def always_high_fit_model(model, prompt):
    return "Fit Alto"
