"""Job registry and option parsing.

Jobs are discovered automatically. A job is any public function under ``plans`` or ``streaming``
whose first two parameters, ``spark`` and ``data_dir``, are its only required ones.
"""

import dataclasses
import datetime
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from typing import Any, get_args

from pyspark.sql import DataFrame

from kerbside import plans, streaming
from kerbside.settings import ClusterOptions

Job = Callable[..., DataFrame]


def _discover_jobs() -> Iterator[tuple[str, Job]]:
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    param.name for param in parameters if param.default is param.empty
                ]
                if required == ["spark", "data_dir"] and not name.startswith("_"):
                    yield name, function


JOBS: dict[str, Job] = dict(_discover_jobs())


def parse_job_options(job_name: str, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` strings into keyword arguments for a job.

    Numbers and lists are parsed as JSON. Fields of a job's clustering ``options`` are set by field name.
    """
    parameters = dict(list(inspect.signature(JOBS[job_name]).parameters.items())[2:])
    cluster_options = (
        parameters.pop("options").default if "options" in parameters else None
    )
    cluster_fields = (
        [field.name for field in dataclasses.fields(cluster_options)]
        if cluster_options
        else []
    )
    kwargs = {}
    for option, _, raw_value in (
        assignment.partition("=") for assignment in assignments
    ):
        if option in cluster_fields:
            kwargs["options"] = cluster_options = dataclasses.replace(
                cluster_options, **{option: json.loads(raw_value)}
            )
        elif option in parameters:
            kwargs[option] = _parse_option_value(
                raw_value, parameters[option].annotation
            )
        else:
            raise ValueError(
                f"{job_name} has no option {option!r}; it has {[*parameters, *cluster_fields] or 'none'}"
            )
    return kwargs


def _parse_option_value(raw_value: str, annotation: Any) -> Any:
    types = {annotation, *get_args(annotation)}
    if ClusterOptions in types:
        return [ClusterOptions(*values) for values in json.loads(raw_value)]
    if datetime.date in types:
        return datetime.date.fromisoformat(raw_value)
    return raw_value if str in types else json.loads(raw_value)
