"""Registry of jobs, keyed by name."""

from blogsieve.plans import (
    clustering,
    exports,
    feeds,
    posts,
    similarity,
    sites,
    spam,
    spam_models,
    spam_reports,
    text,
)
from blogsieve.streaming import comment_streams, post_streams

JOBS = {
    job.__name__: job
    for job in (
        feeds.post_feed_export,
        feeds.comment_feed_export,
        feeds.feeds_to_clean_corpus,
        feeds.feed_seed_coverage,
        exports.tidy_post_exports,
        exports.exports_to_json_lines,
        exports.load_comment_lines,
        exports.load_posts_strict,
        exports.export_file_audit,
        exports.export_schema_profile,
        sites.page_titles,
        sites.page_links,
        sites.page_comments,
        sites.site_rule_coverage,
        sites.archive_comment_crawl,
        sites.paginated_title_crawl,
        sites.next_blog_title_crawl,
        sites.crawl_frontier,
        posts.clean_posts,
        posts.clean_posts_robust,
        posts.post_metadata,
        posts.author_index,
        posts.post_corpus_upsert,
        text.post_keywords,
        text.post_feature_table,
        text.ngram_counts,
        text.next_word_suggestions,
        text.binary_bag_of_words,
        text.hashed_term_counts,
        text.vocabulary_idf,
        text.post_tfidf,
        text.field_tfidf,
        text.post_vector_norms,
        text.post_top_keywords,
        text.keyword_inverted_index,
        text.keyword_topics,
        text.blog_top_keywords,
        text.approx_vocabulary_size,
        spam.comment_spam_features,
        spam.spam_score_comments,
        spam.top_spam_comments,
        spam.spam_report_from_exports,
        spam.filter_comment_exports,
        spam.crawled_comment_spam_scores,
        spam.spam_scores_learned_blacklist,
        spam.spam_weak_labels,
        spam.spam_feature_ranges,
        spam.spam_features_mean_normalized,
        spam.spam_feature_ranking,
        spam.spam_threshold_sweep,
        spam.approx_spam_threshold,
        spam_reports.learn_blacklist,
        spam_reports.blacklist_candidates,
        spam_reports.approx_frequent_comment_words,
        spam_reports.blacklist_term_hits,
        spam_reports.repeated_comment_texts,
        spam_reports.blog_spam_trend,
        spam_reports.author_spam_profile,
        spam_reports.spam_link_hosts,
        spam_models.spam_linear_descent,
        spam_models.spam_linear_least_squares,
        spam_models.spam_linear_residuals,
        spam_models.known_spam_linear_descent,
        spam_models.spam_rule_confusion_matrix,
        spam_models.spam_train_test_split,
        spam_models.spam_classifier_evaluation,
        spam_models.spam_logistic_model,
        spam_models.spam_logistic_scoring,
        spam_models.spam_text_classifier,
        spam_models.spam_cutoff_report,
        similarity.nearest_post,
        similarity.approx_nearest_post,
        similarity.related_posts,
        similarity.title_content_agreement,
        similarity.post_story_groups,
        similarity.similar_post_pairs,
        similarity.masked_near_copies,
        similarity.reposting_blogs,
        similarity.title_cosine_matrix,
        similarity.feeds_to_nearest_post,
        clustering.kmeans_seed_centroids,
        clustering.kmeans_single_round,
        clustering.kmeans_dense_vectors,
        clustering.kmeans_choose_k,
        clustering.kmeans_post_topics,
        clustering.new_post_topics,
        clustering.cluster_top_keywords,
        clustering.post_topic_silhouette,
        clustering.cluster_posts_by_similarity,
        clustering.exports_to_post_clusters,
        comment_streams.stream_comment_ingest,
        comment_streams.stream_comment_repeats,
        comment_streams.stream_spam_alerts,
        comment_streams.stream_daily_comment_signals,
        post_streams.stream_feeds_to_corpus,
        post_streams.stream_document_frequency,
        post_streams.stream_nearest_post,
    )
}
