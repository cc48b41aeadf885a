"""Name-to-job table of the batch jobs, for tools that run them by name."""

from __future__ import annotations

import inspect

from gaugework.plans import  fetching, jobs, service_run, steps
from gaugework.streaming import jobs as stream_jobs


def _jobs_of(module) -> dict:
    return {name: fn for name, fn in vars(module).items()
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]}


JOBS = {**_jobs_of(jobs), **_jobs_of(steps), **_jobs_of(fetching), **_jobs_of(stream_jobs),
        **_jobs_of(service_run)}


def side_output_kwargs(name: str, out_dir: str) -> dict:
    """Keyword arguments that send a job's side outputs to ``out_dir``."""
    params = inspect.signature(JOBS[name]).parameters
    return {"output_dir": out_dir} if "output_dir" in params else {}
