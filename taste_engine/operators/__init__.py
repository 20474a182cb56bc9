"""DataFrame-to-DataFrame operators.

Every operator takes typed DataFrames (snake_case columns, see
``taste_engine.sources.schemas``) and returns a lazy DataFrame; nothing runs
until the caller acts on the result.
"""
