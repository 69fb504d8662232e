"""inkstream.sources"""
