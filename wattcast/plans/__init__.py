"""Whole jobs and named reports over a folder of the four raw tables."""
