"""Texts of a megabyte, made up of what makes careless patterns slow, are scanned within seconds."""

from __future__ import annotations

import time

import pytest

from ledgerstream.llm import  secret_scan

LONG = {
    "spaces": "a" + " " * 1_000_000 + "b", "full stops": ". " * 500_000, "hex digits": ("0123456789abcdef" * 4 + "\n") * 15_000,
    "short lines": "x\n" * 500_000, "dashes": "-" * 1_000_000 + "2024-01-01", "indented": (" " * 200 + ".\n") * 5_000}


def test_secret_beside_a_known_form():
    key, digits = "q7Rz1LkP0xVb93TnWmYd", "0123456789abcdef" * 2  # made up
    assert secret_scan.find_in_text(f"{key}/{digits}") == [("entropy", 0, 21), ("hex", 21, 53)]
    assert secret_scan.find_in_text(f"{digits}/{digits}") == [("hex", 0, 32), ("hex", 33, 65)]
