"""Registry of jobs by name, discovered from the public members of the job modules."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from waypost.streaming.job import FeedJob

JOB_MODULES = (
    "plans.loads",
    "plans.tasks",
    "plans.health",
    "plans.flow",
    "plans.speed",
    "plans.tracks",
    "plans.vehicles",
    "plans.investigations",
    "plans.network",
    "plans.roads",
    "plans.samples",
    "plans.estimates",
    "plans.predictions",
    "streaming.landing",
    "streaming.health",
    "streaming.flow",
    "streaming.occupancy",
    "streaming.speed",
    "streaming.vehicles",
)

_MEMBERS = [
    member
    for module in (
        import_module(f"waypost.{module_name}") for module_name in JOB_MODULES
    )
    for name, member in vars(module).items()
    if getattr(member, "__module__", None) == module.__name__
    and not name.startswith("_")
]

# Job functions that take a session and an input location. Those named *_stream replay the archived feed.
JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job for job in _MEMBERS if inspect.isfunction(job)
}

# Streaming job classes, for running against a live feed.
LIVE_JOBS: dict[str, type[FeedJob]] = {
    job.name: job
    for job in _MEMBERS
    if inspect.isclass(job) and issubclass(job, FeedJob)
}
