"""Shared audit operators: file, element and value transforms, joins and graph traversals."""
