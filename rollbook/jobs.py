"""Job discovery and parameter parsing, so that the CLI can list jobs and run them by name."""

from __future__ import annotations

import inspect
import json
import pkgutil
from collections.abc import Callable, Iterable
from importlib import import_module
from typing import Any

from pyspark.sql import DataFrame

from rollbook.errors import RollbookError

Job = Callable[..., DataFrame]

_PACKAGES = (
    "plans",
    "refresh",
    "deliveries",
    "audits",
    "outreach",
    "network",
    "estimates",
    "models",
    "streaming",
)


def discover_jobs() -> dict[str, Job]:
    """Find public functions that require only a session and a table source and return a DataFrame."""
    jobs = {}
    for package in (import_module(f"rollbook.{name}") for name in _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), _is_job
            ):
                if function.__module__ == module.name:
                    jobs[name] = function
    return jobs


def get_job_description(job: Job) -> str:
    return inspect.getdoc(job).partition("\n")[0]


def is_stream(job: Job) -> bool:
    """Check for a streaming job. These watch a folder and cannot use any other table source."""
    return "folder" in inspect.signature(job).parameters


def parameters(job: Job, settings: Iterable[str]) -> dict[str, Any]:
    """Parse ``name=value`` settings into job arguments. Values are JSON, except for ``str`` ones."""
    optional_params = list(inspect.signature(job).parameters.values())[2:]
    is_str_param = {
        param.name: param.annotation.startswith("str") for param in optional_params
    }
    kwargs = {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        if name not in is_str_param:
            raise RollbookError(
                f"{job.__name__} takes {list(is_str_param)}, not {name!r}"
            )
        try:
            kwargs[name] = raw_value if is_str_param[name] else json.loads(raw_value)
        except json.JSONDecodeError:
            raise RollbookError(
                f"{name} needs a JSON value, not {raw_value!r}"
            ) from None
    return kwargs


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required_params = [
        param.name
        for param in signature.parameters.values()
        if param.default is param.empty
    ]
    reads_tables = required_params in (["spark", "data"], ["spark", "folder"])
    return reads_tables and signature.return_annotation == "DataFrame"
