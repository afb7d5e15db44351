"""Look up expected results by query name."""

from tests.brute_force import (
    batch_results,
    corpus_results,
    label_results,
    mining_results,
    tables,
)

_MODULES = (batch_results, corpus_results, label_results, mining_results)


def has_exact_result(name):
    """Return whether the query has an exact result. Estimates and models are tested separately."""
    return any(hasattr(module, name) for module in _MODULES)


def expected_rows(name, data_dir):
    compute = next(
        getattr(module, name) for module in _MODULES if hasattr(module, name)
    )
    return list(compute(tables.load(str(data_dir))))
