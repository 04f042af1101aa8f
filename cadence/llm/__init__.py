"""Preparing text, chat and embedding tables for language-model training.

Each module holds one operator with its own general interface; ``queries``
applies them to a folder of tables.
"""
