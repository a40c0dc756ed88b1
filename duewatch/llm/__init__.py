"""Prepare a text corpus for training language models.

Each module below provides one DataFrame operator; `queries` applies them to whole tables.

    language       language identification for pages and documents
    quality        document quality filtering
    toxicity       document- and sentence-level toxicity detection
    minhash        near-duplicate document clustering
    embeddings     near-duplicate vector clustering
    substrings     substring deduplication against earlier documents
    mixing         document sampling and ordering
    token_counts   token counting with a unigram vocabulary
    bpe            BPE encoding and decoding
    token_files    compressed file storage for token IDs

Documents have a long `doc_id` and a string `text`. The rest of the library does not depend on this
package.
"""
