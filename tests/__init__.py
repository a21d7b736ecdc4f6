"""Tests for the loreloom library."""
