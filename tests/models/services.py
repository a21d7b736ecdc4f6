"""Reference models for the jobs that process service calls and logs."""

import hashlib
import json
import math
import re
from datetime import datetime

import numpy as np

from tests.models.basics import distinct, parse_json_object, model


class RawJsonNumber(str):
    """A JSON number that preserves its original text representation."""


def canonical(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{canonical(key)}:{canonical(value[key])}" for key in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    return (
        value
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def parse_timestamp(text, pattern):
    try:
        return (
            datetime.fromisoformat(text)
            if re.fullmatch(pattern, text or "", re.ASCII)
            else None
        )
    except ValueError:
        return None
