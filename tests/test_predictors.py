"""Tests for fingerprinting and per-worker caching of user-supplied predictors."""

import os
import re
import subprocess
import sys
import threading
from collections import Counter
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from logmill.operators.templates import as_model, generate_templates
from logmill.plans.labelling import WrongPredictorError, require_predictor
from logmill.plans.migration import start_template_memory
from logmill.runtime.fingerprints import fingerprint
from logmill.sources.store import Store


def load(*_arguments, **_options):
    return list


class Loader:
    def __init__(self, setting):
        self.setting, self.owner = setting, self

    def __call__(self):
        return list


def factories():
    def make_closure(value):
        return lambda: load(value)

    settings = [
        "X",
        "Y",
        b"X",
        1,
        1.0,
        Path("X"),
        {"a", "b", "c"},
        re.compile("X"),
        np.ones(2),
    ]
    builders = (
        partial(partial, load),
        Loader,
        make_closure,
        lambda value: partial(load, path=value),
    )
    loaders = [
        build(setting) for build in builders for setting in (*settings, np.zeros(2))
    ]
    extra_loaders = [
        Loader("X").__call__,
        Loader("Y").__call__,
        lambda: load("X"),
        lambda: load("Y"),
    ]
    return [load, *loaders, *extra_loaders]


def test_factory_fingerprints_are_unique_and_stable_across_processes():
    fingerprints = list(map(fingerprint, factories()))
    assert (
        len(set(fingerprints)) == len(fingerprints)
        and fingerprints[0] == f"{__name__}:load"
    )
    script = f"from {__name__} import *; print(*map(fingerprint, factories()))"
    subprocess_output = subprocess.check_output(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        env=os.environ | {"PYTHONHASHSEED": "12345"},
        text=True,
    )
    assert subprocess_output.split() == fingerprints


def test_store_rejects_same_loader_with_different_arguments(spark, tmp_path):
    start_template_memory(Store(spark, tmp_path), partial(load, "X"))
    require_predictor(Store(spark, tmp_path), partial(load, "X"))
    with pytest.raises(WrongPredictorError):
        require_predictor(Store(spark, tmp_path), partial(load, "Y"))
    with pytest.raises(TypeError, match="give this predictor an identity"):
        as_model(partial(load, threading.Lock()))


def test_model_is_loaded_once_per_worker_across_tasks_and_jobs(spark, tmp_path):
    load_log = tmp_path / "loads"

    def load_model():
        with load_log.open("a") as log_file:
            print(os.getpid(), file=log_file)
        return lambda messages: [str(os.getpid())] * len(messages)

    lines_df = spark.range(500).selectExpr("string(id) AS raw")
    jobs_by_pid = Counter()
    for _ in range(6):
        predictions = generate_templates(lines_df, load_model).collect()
        jobs_by_pid.update({row.model_template for row in predictions})
    assert (
        sorted(load_log.read_text().split()) == sorted(jobs_by_pid)
        and max(jobs_by_pid.values()) > 1
    )
