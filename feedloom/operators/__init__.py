"""DataFrame operators over feeds, entries, pages and landed articles.

Each module holds ``DataFrame -> DataFrame`` transformations and, for each, a
``run_*`` job that reads the stored tables of a folder and applies it.
"""
