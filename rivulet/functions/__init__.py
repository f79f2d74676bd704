"""Scalar column expressions shared by the pipelines."""
