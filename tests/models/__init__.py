"""Brute-force reference models of the jobs: plain Python over lists of rows, sharing no code with the library.

Each model is named after its job, takes the input tables and yields the expected rows, omitting columns whose values
are unspecified.
"""

from tests.models import knowledge, media, records, retrieval, services
from tests.models.basics import MODELS

__all__ = ["MODELS", "knowledge", "media", "records", "retrieval", "services"]
