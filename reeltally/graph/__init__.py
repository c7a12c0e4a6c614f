"""Algorithms on the bipartite user-movie graph, in which each rating is an edge.

A user and a movie with the same id are distinct nodes. Iterative jobs checkpoint each step to
scratch space, so that query plans stay short and a lost executor costs at most one step.
"""
