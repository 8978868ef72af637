"""Preparation of text, chat and vector data for training: each module holds one operator over DataFrames."""
