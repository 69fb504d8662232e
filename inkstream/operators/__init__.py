"""inkstream.operators"""
