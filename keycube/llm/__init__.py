"""Operators that prepare training text for language models.

Each module holds one operator with a general interface; ``queries`` applies
them to the standard tables and reduces their output to checkable digests.
"""
