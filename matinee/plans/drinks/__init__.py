"""Jobs for drinks and their menu entries: price lists, price increases, additions and deletions."""
