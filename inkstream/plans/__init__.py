"""inkstream.plans"""
