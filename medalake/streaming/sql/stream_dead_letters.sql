SELECT partition_no, msg_offset, reason, value FROM lost_messages
