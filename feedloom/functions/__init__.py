"""Column functions: dates, text cleaning, HTML, URLs, model replies, tokens.

Everything here except the tokenizer is a built-in Spark expression, so it runs
inside whole-stage code generation with no Python worker.
"""
