"""Exploratory analysis of map tags to inform category and feature design."""
