"""Named jobs: each takes ``(spark, base_dir)`` and returns a DataFrame."""

from __future__ import annotations

import functools

from tabscope.session import ensure_checkpoint_dir, ship_package


def job(fn):
    """Prepare the session for a job: package available to Python workers and
    a checkpoint folder set (the session's own when it has one)."""

    @functools.wraps(fn)
    def run(spark, base_dir, *args, **kwargs):
        ship_package(spark)
        ensure_checkpoint_dir(spark)
        return fn(spark, base_dir, *args, **kwargs)

    return run
