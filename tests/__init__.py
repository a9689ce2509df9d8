"""Tests for the paytide library."""

import pytest

pytest.register_assert_rewrite("tests.support")
