"""Tests for the lendwatch library."""
