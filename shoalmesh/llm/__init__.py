"""Text preprocessing for language-model training: filtering, deduplication, scoring and encoding.

Operators take DataFrames with a `text` column. Those that compare documents also require an integer
`doc_id`. See README.md in this folder for the list of operators.
"""
