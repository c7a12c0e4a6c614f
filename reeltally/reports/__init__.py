"""The five standard report jobs, each reading raw text files and publishing a text report.

Each report module provides a DataFrame transformation and a ``publish`` job that handles I/O.
A job validates only the fields its report needs and quarantines lines that fail validation.
"""
