"""Spark-based book recommendations from a purchase log and book descriptions.

``functions``  column expressions
``sources``    readers, writers and persisted tables
``operators``  DataFrame transformations
``models``     topic and factor models, and per-user top-N item retrieval
``plans``      end-to-end batch jobs
``streaming``  jobs that incrementally update tables as data arrives
``queries``    predefined queries over a directory of shop tables
"""

__version__ = "0.1.0"
