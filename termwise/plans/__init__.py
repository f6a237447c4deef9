"""Whole jobs: each composes operators over the input tables of one folder
and returns a DataFrame.  Index-based jobs build the saved index once per
input version and analysis settings, and reuse it afterwards."""
