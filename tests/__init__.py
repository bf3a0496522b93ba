"""Tests for the waypost package."""
