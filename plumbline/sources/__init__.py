"""Readers for model exports (folders or databases), the parameter registry and workbooks."""
