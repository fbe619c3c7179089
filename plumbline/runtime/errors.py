"""Error classification that separates data errors from environment and setup failures."""

from __future__ import annotations

import builtins
import re
from collections.abc import Iterator
from enum import StrEnum, auto
from typing import Any

from py4j.protocol import Py4JError, Py4JJavaError
from pyspark.errors import AnalysisException, PythonException

from plumbline.schemas import SchemaError


class ErrorKind(StrEnum):
    """The source of an error: the input data, the cluster and its storage, or the job setup."""

    DATA = auto()
    ENVIRONMENT = auto()
    SETUP = auto()


# SQLSTATE classes. Data: cardinality, data exception, constraint, raised error.
# Environment: connection, authorisation, rollback, resources, operator, system, call interface,
# unreadable file. Setup: syntax.
_SQLSTATE_CLASSES_BY_KIND = {
    ErrorKind.DATA: {"21", "22", "23", "P0"},
    ErrorKind.ENVIRONMENT: {"08", "28", "40", "53", "57", "58", "HY", "KD"},
    ErrorKind.SETUP: {"42"},
}
_ENVIRONMENT_CLASSES = {
    "java.io.IOException",
    "java.lang.InterruptedException",
    "java.lang.LinkageError",
    "java.lang.OutOfMemoryError",
    "java.sql.SQLRecoverableException",
    "java.sql.SQLTransientException",
    "java.util.concurrent.TimeoutException",
    "org.apache.spark.TaskKilledException",
}
# Thrown with no underlying cause when the scheduler aborts a job, e.g. after executor loss.
_SPARK_EXCEPTION_CLASS = "org.apache.spark.SparkException"
_TASK_EXCEPTION_PATTERN = re.compile(r"^(\w[\w.]*)(?::.*)?$", re.MULTILINE)
_MAX_CAUSE_LENGTH = 500


def classify_error(error: Exception) -> ErrorKind:
    """Classify an error by exception type and SQLSTATE, not by its message, which may contain data.

    Unrecognised errors default to ``DATA``, the most likely source of unexpected failures.
    """
    if isinstance(error, AnalysisException | SchemaError):
        return ErrorKind.SETUP
    if isinstance(error, PythonException):
        type_names = (
            match[1] for match in _TASK_EXCEPTION_PATTERN.finditer(str(error))
        )
        builtin_types = [
            kind
            for name in type_names
            if isinstance(kind := getattr(builtins, name, None), type)
        ]
        return _classify_python_error(builtin_types[-1] if builtin_types else Exception)
    if not (causes := list(_java_causes(error))):
        return _classify_python_error(type(error))
    hierarchies = [list(_class_names(cause)) for cause in causes]
    sqlstate_classes = {
        sqlstate[:2] for sqlstate in map(_sqlstate, causes, hierarchies) if sqlstate
    }
    for kind, kind_classes in _SQLSTATE_CLASSES_BY_KIND.items():
        if sqlstate_classes & kind_classes:
            return kind
    if hierarchies[-1][0] == _SPARK_EXCEPTION_CLASS or any(
        map(_ENVIRONMENT_CLASSES.intersection, hierarchies)
    ):
        return ErrorKind.ENVIRONMENT
    return ErrorKind.DATA


def summarize_error(error: Exception) -> str:
    """Return a short, single-line summary of the root cause, without stack traces."""
    if isinstance(error, PythonException):
        messages = [match[0] for match in _TASK_EXCEPTION_PATTERN.finditer(str(error))]
    else:
        messages = [cause.toString() for cause in _java_causes(error)]
    root_message = messages[-1] if messages else f"{type(error).__name__}: {error}"
    return root_message.strip().partition("\n")[0][:_MAX_CAUSE_LENGTH]


def _classify_python_error(error_type: type) -> ErrorKind:
    if issubclass(error_type, OSError | MemoryError | Py4JError):
        return ErrorKind.ENVIRONMENT
    return (
        ErrorKind.SETUP
        if issubclass(error_type, ImportError | NameError)
        else ErrorKind.DATA
    )


def _java_causes(error: Exception) -> Iterator[Any]:
    is_py4j_error = isinstance(error, Py4JJavaError)
    cause = error.java_exception if is_py4j_error else getattr(error, "_origin", None)
    while cause is not None:
        yield cause
        cause = cause.getCause()


def _class_names(throwable: Any) -> Iterator[str]:
    """Yield the throwable's class name, then the names of its interfaces and superclasses."""
    java_class = throwable.getClass()
    while java_class is not None:
        yield from (
            java_type.getName()
            for java_type in (java_class, *java_class.getInterfaces())
        )
        java_class = java_class.getSuperclass()


def _sqlstate(throwable: Any, lineage: list[str]) -> str | None:
    if "org.apache.spark.SparkThrowable" in lineage:
        return throwable.getSqlState()
    return throwable.getSQLState() if "java.sql.SQLException" in lineage else None
